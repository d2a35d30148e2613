import sys

from lotline.cli import main

sys.exit(main())
