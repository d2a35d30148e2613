"""The listing feed's fixed layout and the constants of the cleaning rules.

The values in this module define what the jobs compute, so they are kept together.
"""

from pyspark.sql import types as T

# Field names of a listing line, by position (0-based), and their parsed Spark types.
LISTING_FIELDS = [
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("price", T.LongType()),
    ("year", T.LongType()),
    ("condition", T.StringType()),
    ("mileage", T.DoubleType()),
    ("fuel_type", T.StringType()),
    ("volume", T.DoubleType()),
    ("color", T.StringType()),
    ("transmission", T.StringType()),
    ("drive_unit", T.StringType()),
    ("segment", T.StringType()),
]
LISTING_COLUMNS = [name for name, _ in LISTING_FIELDS]
N_LISTING_FIELDS = len(LISTING_FIELDS)

# Field separator of a listing line; quotes have no special meaning.
FIELD_SEPARATOR = ","

# The exact header line the feed is supposed to start with.
HEADER_LINE = (
    "make,model,priceUSD,year,condition,mileage,fuel_type,volume(cm3),"
    "color,transmission,drive_unit,segment"
)

# Lines starting with this text (case-sensitive, no trimming) are dropped as headers.
HEADER_PREFIX = "make"

# Listings cheaper than this many dollars reach no output of the ETL.
MIN_PRICE = 7000

# Texts of the volume field that mean "no value".
VOLUME_NULL_TEXTS = ["", "nan"]

# Lookup documents of this type enrich listings by their drive_unit.
BONUS_TYPE = "drive_unit"

# A file is ingested when its bucket-relative name contains this marker.
ARRIVAL_MARKER = "in/"

# The warehouse table's declared schema: name, Spark type, required.
WAREHOUSE_FIELDS = [
    ("make", T.StringType(), True),
    ("model", T.StringType(), True),
    ("price", T.LongType(), True),
    ("year", T.LongType(), True),
    ("condition", T.StringType(), True),
    ("mileage", T.DoubleType(), True),
    ("fuel_type", T.StringType(), True),
    ("volume", T.DoubleType(), False),
    ("transmission", T.StringType(), True),
    ("drive_unit", T.StringType(), True),
    ("bonus_type", T.StringType(), True),
    ("bonus_price", T.LongType(), True),
]
WAREHOUSE_COLUMNS = [name for name, _, _ in WAREHOUSE_FIELDS]

# Column names of the exploration ("profile") view of the raw files, by position.
PROFILE_FIELDS = [
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("price_usd", T.LongType()),
    ("year", T.LongType()),
    ("condition", T.StringType()),
    ("mileage", T.DoubleType()),
    ("fuel_type", T.StringType()),
    ("volume_cm3", T.DoubleType()),
    ("color", T.StringType()),
    ("transmission", T.StringType()),
    ("drive_unit", T.StringType()),
    ("segment", T.StringType()),
]
PROFILE_COLUMNS = [name for name, _ in PROFILE_FIELDS]
PROFILE_NUMERIC_COLUMNS = ["price_usd", "year", "mileage", "volume_cm3"]

# Parse failure reasons, in the order the fields are checked.
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_PRICE = "bad_price"
REASON_BAD_YEAR = "bad_year"
REASON_BAD_MILEAGE = "bad_mileage"
REASON_BAD_VOLUME = "bad_volume"
# Enrichment failure reasons.
REASON_NO_BONUS = "no_bonus"
REASON_NULL_BONUS_PRICE = "null_bonus_price"

# Fixed parameters of the exploration of a feed: the price limit counted above, the
# ranges of the two price histograms and their bin count, the make whose duplicated
# rows are reviewed, and the preview length.
PRICE_LIMIT = 100000
PRICE_RANGE = (1000, 120000)
PRICE_RANGE_WITH_DRIVE_UNIT = (7000, 78000)
HISTOGRAM_BINS = 10
DUPLICATE_REVIEW_MAKE = "audi"
PREVIEW_ROWS = 5
