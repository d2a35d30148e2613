"""Corpus operators against plain Python versions, on small texts made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotline.llm import line_runs, pieces
from lotline.llm.fingerprints import edited_fingerprints, fingerprint, likeness
from lotline.llm.line_runs import without_repeated_lines
from lotline.llm.mixture import mixed_sources, sampling_rates
from lotline.llm.near_duplicates import near_duplicates, pairs_apart
from lotline.llm.personal_data import personal_data
from lotline.llm.pieces import encode_batch, encoded, load_vocabulary
from lotline.llm.repeated_strings import repeated_strings
from lotline.llm.repetition import repetition_rules
from lotline.llm.storage import stored
from lotline.llm.suffix_order import deep_shallow_order
from lotline.llm.toxicity import toxicity
from lotline.llm.weak_labels import pattern_posteriors, text_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans int"


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def table(spark, texts):
    """Documents with columns whose names the operators also use."""
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = prose(rng, 300)
    shared = prose(rng, 60)
    out = [None, "", " \n ", "one", "one", "two words", prose(rng, 5000), base, base]
    for _ in range(60):  # near copies of one text, at many distances
        words = base.split()
        for at in rng.sample(range(len(words)), rng.randrange(1, 14)):
            words[at] = f"e{rng.randrange(10**6)}"
        out.append(" ".join(words))
    out += [prose(rng, 80) + " " + shared + " " + prose(rng, 80) for _ in range(20)]
    return out


OPERATORS = {
    "near duplicates": near_duplicates,
    "repeated strings": repeated_strings,
    "repetition rules": repetition_rules,
    "personal data": personal_data,
    "line runs": without_repeated_lines,
    "mixture": mixed_sources,
    "fingerprints": edited_fingerprints,
    "quality": text_quality,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](table(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, texts, name):
    assert OPERATORS[name](table(spark, texts)).count() == len(texts)


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(table(spark, texts), shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_unlike_copies_of_one_text_are_not_paired_up(spark, monkeypatch):
    # Words made up for the test. So many are changed in each copy that hardly any two are alike.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"x{rng.randrange(9)}" if rng.random() < 0.06 else w for w in words) for _ in range(80)]
    proposed = []

    def recorded(*args):
        proposed.append(pairs_apart(*args))
        return proposed[-1]

    monkeypatch.setattr("lotline.llm.near_duplicates.pairs_apart", recorded)
    near_duplicates(table(spark, texts), shingle_words=3, percent=85).collect()
    assert proposed[0].count() < 20


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rng = random.Random(7)
    text, other = prose(rng, 100), prose(rng, 100)
    rows = [(2**53 + 1, text), (2**53 + 1, text), (5, text + " end"), (7, "a"), (7, other), (8, other), (None, text), (None, text)]
    documents = spark.createDataFrame([(i, t, "en", "s", None, "x", 1) for i, t in rows], SCHEMA)
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(documents).collect()), key=str)
    assert found == sorted([(2**53 + 1, 5, False), (5, 5, True), (7, 7, True), (8, 7, False), (None, None, True), (None, None, True)], key=str)
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {5, 7, None}


def test_repeated_strings_match_a_window_scan(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                removed[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        expected[i] = bytes(b for b, gone in zip(data, removed) if not gone)
    found = repeated_strings(table(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_suffix_order_sorts_strings():
    rng = np.random.default_rng(3)
    buffer = np.concatenate([rng.integers(97, 99, 3000), np.full(400, 97), rng.integers(97, 99, 300), np.full(300, 98)]).astype(np.uint8)
    buffer = np.concatenate([buffer, buffer[500:1500]])
    starts = np.arange(len(buffer) - 99)
    order, same = deep_shallow_order(buffer, starts, 100)
    strings = [buffer[s : s + 100].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == [a == b for a, b in zip(same, same[1:])]


def test_personal_data_spans(spark):
    # Addresses and numbers are made up; the card and account numbers only pass their checksums.
    text = "mail a.b@c.example.org, ip 10.0.0.300 or 10.0.0.3; card 4111 1111 1111 1111 iban GB82 WEST 1234 5698 7654 32 call +1 (212) 555-0100 😀 x@y.zz"
    spans = personal_data(table(spark, [text])).first().spans
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("phone", "+1 (212) 555-0100"), ("email", "x@y.zz"),
    ]


def test_repetition_counts(spark):
    line = "a b c d e"
    row = repetition_rules(table(spark, [f"{line}\n{line}\n \n# x é"])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 13, 1, 1, 10)
    assert row.base_failed and not row.kept


def test_later_runs_of_lines_go(spark):
    run = "".join(f"This is line {i} of a run.\n" for i in range(5))
    found = without_repeated_lines(table(spark, ["Start here.\n" + run, "Other start.\n" + run + "Own end."])).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["Start here.\n" + run, "Other start.\nOwn end."]


def scanned(texts, n_words=50, n_lines=3, long_line=200):
    """What is left of each text, by looking every run up among all earlier ones."""
    seen, left = set(), []
    for text in texts:
        words = re.findall(r"\S+\s*", text)
        bare = [w.strip() for w in words]
        ends = [i + 1 for i, w in enumerate(words) if re.search(r"(\n|[.!?] )$", w) or i + 1 == len(words)]
        begins = [0, *ends]
        runs = [("words", i, i + n_words) for i in range(len(words) - n_words + 1)]
        runs += [("lines", begins[i], ends[i + n_lines - 1]) for i in range(len(ends) - n_lines + 1)]
        runs += [("lines", b, e) for b, e in zip(begins, ends) if len("".join(words[b:e])) >= long_line]
        gone = set()
        for kind, b, e in sorted(runs):
            key = (kind, *bare[b:e])
            gone.update(range(b, e) if key in seen else ())
            seen.add(key)
        left.append("".join(w for i, w in enumerate(words) if i not in gone))
    return left


def test_repeats_match_a_window_scan(spark):
    rng = random.Random(8)
    common = ["Released under the MIT License. ", "Yes. ", "Read more.\n"]
    pool = [prose(rng, rng.randrange(3, 45)).capitalize() + rng.choice([". ", ".\n", "! "]) for _ in range(60)]
    long_text = prose(rng, 400)
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 8)):
            at = rng.randrange(len(pool) - 3)
            parts += rng.choice([pool[at : at + rng.randrange(1, 4)], [rng.choice(common)], [prose(rng, 20, 10**6) + ". "]])
            begin = rng.randrange(300)
            parts += rng.choice([[], [" ".join(long_text.split()[begin : begin + rng.randrange(45, 90)]) + " "]])
        texts.append("".join(parts))
    texts += ["again and " * 80, "x " * 49 + "x", "x " * 51]
    found = {r.doc_id: r.text for r in without_repeated_lines(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == scanned(texts)


def test_passages_of_fifty_words_go_wherever_they_begin(spark):
    rng = random.Random(2)
    passage = prose(rng, 25) + ". " + prose(rng, 25)
    found = without_repeated_lines(table(spark, [f"One {passage} two.", f"Three {passage} four."])).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in found] == [(f"One {passage} two.", 0), ("Three four.", 2)]


def test_passages_go_whatever_stands_around_them(spark):
    """The words before and after a passage may end a sentence in one text and not in another."""
    rng = random.Random(3)
    passage = ", ".join(prose(rng, 10) for _ in range(5))
    texts = [f"{a} {passage} {b}" for a in ("one", "two.", "") for b in ("three", "four.", "")] + [passage.replace(" ", "\n  ")]
    found = {r.doc_id: r.text for r in without_repeated_lines(table(spark, texts)).collect()}
    assert [found[i].split() for i in range(len(texts))] == [t.split() for t in scanned(texts)]
    assert found[len(texts) - 1] == ""


def test_white_space_is_settled_once_for_each_line(spark):
    plan = line_runs._repeated_lines(spark.createDataFrame([(1, "a")], "number long, text string"))._jdf.queryExecution().optimizedPlan().toString()
    runs, _, lines = plan.partition("Generate posexplode")
    assert "replace(" in lines and "replace(" not in runs


def test_repeated_lines_keep_little_on_disk(spark):
    """Texts without repeats leave less on disk than they take up themselves."""
    rng = random.Random(5)
    texts = [". ".join(prose(rng, 9, 10**6) for _ in range(60)) for _ in range(300)]
    folder = spark.conf.get("spark.checkpoint.dir")
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)
    at_first = size()
    assert without_repeated_lines(table(spark, texts)).where("n_removed > 0").count() == 0
    assert size() - at_first < sum(map(len, texts)) / 4


def test_repeated_rows_and_rows_without_id_keep_a_copy(spark):
    rng = random.Random(6)
    first, second, third = (". ".join(prose(rng, 20) for _ in range(5)) for _ in range(3))
    rows = [(1, first), (1, first), (2, "short"), (2, "short"), (None, second), (None, second), (None, third), (None, first), (3, None)]
    documents = spark.createDataFrame([(i, t, "en", "s", None, "x", 1) for i, t in rows], SCHEMA)
    expected = [("1", first), ("2", "short"), ("3", ""), ("None", ""), ("None", second), ("None", third)]
    assert sorted((str(r.doc_id), r.text) for r in without_repeated_lines(documents).collect()) == sorted(expected)
    kept = corpus_pipeline.drop_repeated_lines(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == sorted(e for e in expected if e != ("None", ""))


def test_edits_and_fingerprints(spark, texts):
    row = F.struct("doc_id", "edited", fingerprint(F.col("signatures")).alias("own"), likeness(F.col("signatures"), F.col("edited_signatures")).alias("near"))
    found = {r[0].doc_id: r[0] for r in edited_fingerprints(table(spark, texts)).select(row).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        n = len(text) // 4
        assert found[i].edited == text[: len(text) - n] + following[:n]
        assert 0 <= found[i].near <= 1
    assert found[7].own == found[8].own != found[6].own


def test_mixture_meets_its_targets(spark, texts):
    rows = sampling_rates(table(spark, texts), F.lit("t"), {"source": 0.5, "lang": 1.0, "topic": 1.0}).collect()
    own, wanted = Counter(), Counter()
    for r in rows:
        own[r.source] += r.n_words
        wanted[r.source] += r.wanted
        assert 0 <= r.rate <= 1 + 1e-9
    flat = {s: n**0.5 for s, n in own.items()}
    for s in own:
        assert wanted[s] / sum(wanted.values()) == pytest.approx(flat[s] / sum(flat.values()), rel=1e-3)


def test_raking_few_cells_needs_no_shuffle(spark, texts, monkeypatch):
    plans = []

    def recorded(df, purpose):
        if purpose == "raked":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr("lotline.llm.mixture.stored", recorded)
    sampling_rates(table(spark, texts), F.lit("a"))
    assert len(plans) > 1 and not any("Exchange hashpartitioning" in plan for plan in plans[1:])


def test_a_stray_row_hardly_changes_the_mixture(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 50), "en" if i % 3 else "de", f"s{i % 4 // 2}", None, "x", 1) for i in range(2000)]
    kept = []
    for stray in ([], [(9999, "four words of text", None, None, None, "x", 1)], [(9999, "a new source", "en", "new", None, "x", 1)]):
        found = mixed_sources(spark.createDataFrame(rows + stray, SCHEMA)).where("sampled").select("document.doc_id").collect()
        kept.append(len(found) / len(rows))
        assert not stray or 9999 in {r.doc_id for r in found}
    assert kept == pytest.approx([0.75] * 3, abs=0.04)


def test_pieces_equal_the_library_and_decode(spark, texts):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = load_vocabulary(model)
    odd = [t or "" for t in texts] + ["  two  spaces\n\tand é 漢字 😀 ", "a\0b", "x" * 300, " " * 40 + "x", "def f(x):\n        return x"]
    ids, ends = encode_batch(odd, vocabulary)
    expected = SentencePieceProcessor(model_file=model).encode(odd)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == expected
    assert encoded(table(spark, odd), vocabulary).where("not restored").count() == 0


def test_few_characters_are_encoded_at_once(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(pieces, "encode_batch", lambda texts, vocabulary: sizes.append(sum(map(len, texts))) or (np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)))
    monkeypatch.setattr(pieces, "decode", lambda ids, vocabulary: "")
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", lambda df, run, schema: run)
    texts = ["é" * (pieces.BATCH_CHARS // 4)] * 10 + ["", "a" * (pieces.BATCH_CHARS + 1), "b"]
    rows = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    found = encoded(table(spark, ["a"]), None)([rows])
    assert [i for part in found for i in part.column("doc_id").to_pylist()] == list(range(len(texts)))
    assert sum(sizes) == sum(map(len, texts)) and max(sizes) == pieces.BATCH_CHARS + 1


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    # "vile" and "nasty" stand for insults in these made-up texts.
    rows = [(i, prose(rng, 40) + (" vile nasty " if i % 3 == 0 else " ") + prose(rng, 20)) for i in range(600)]
    documents = table(spark, [t for _, t in rows])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    held_out = toxicity(documents, labels).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in held_out]) > 0.95
    assert toxicity(documents, labels.limit(0)).where("score <> 0").count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    """An insult that only the last of many labelled texts hold counts as well."""
    rng = random.Random(4)
    ids = [r.id for r in spark.range(7200).orderBy(F.xxhash64("id")).collect()]
    # "vile" and "nasty" stand for insults in these made-up texts.
    insults = {i: ("nasty" if n < 6200 else "vile") if n % 2 else "" for n, i in enumerate(ids)}
    documents = table(spark, [f"{prose(rng, 4)} {insults[i]} {prose(rng, 4)}" for i in range(7200)])
    labels = spark.createDataFrame([(i, int(insults[i] != "")) for i in range(7200)], "doc_id long, toxic int")
    unseen = table(spark, [f"{prose(rng, 4)} {word} {prose(rng, 4)}" for word in ["vile", "fine"] * 100])
    found = toxicity(unseen, labels, documents).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in found]) > 0.95


def test_toxicity_thresholds_count_every_labelled_text(spark):
    """Sixty labelled texts are enough for a threshold, though each trains the model too."""
    rng = random.Random(9)
    # "vile" and "nasty" stand for insults in these made-up texts.
    texts = [prose(rng, 20) + (" vile nasty " if i % 3 == 0 else " ") + prose(rng, 20) for i in range(600)]
    documents = table(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 60, "xx").when(F.col("doc_id") < 100, "yy").otherwise("en"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = {r.lang: r.threshold for r in toxicity(documents, labels).select("lang", "threshold").distinct().collect()}
    assert found["xx"] > 0.5 and found["en"] > 0.5 and found["yy"] == 0.5


def test_votes_that_agree_outweigh_the_rest():
    chance = pattern_posteriors({"++++": 800, "--++": 100, "--+-": 60, "+++-": 10})
    assert chance["++++"] > 0.9 and chance["--+-"] < 0.1


BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Personal data by the plain patterns and checks."""

    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0

    found = []
    for kind, pattern in BASE_PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": lambda: True,
                "ip": lambda: all(int(x) <= 255 for x in m[0].split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 10 <= len(digits) <= 15,
            }[kind]()
            found += [(kind, m.start(), m.end())] if fine else []
    return sorted(found)


def test_personal_data_equals_the_plain_patterns(spark):
    rng = random.Random(1)
    # Pieces of made-up addresses and numbers, which join up in every way.
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1111", "10.0.0.1", "255.1.2.300", "1.2.3.4.5", "a@b.c", "x.y+z@q-r.com.", ".@a.b"]
    parts += ["+1 (212) 555-0100", "+49 30 1234567", "12", "7 7 7", " ", "  ", "-", ".", "@", "é", "😀", "word ", "0", "0" * 14, "+", "(", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([5, 20, 40]))) for _ in range(600)]
    texts += ["".join(rng.choice(parts) for _ in range(3000)), "a@b.c " * 1000]
    found = {r.doc_id: sorted((s.kind, s.start, s.end) for s in r.spans if s.kind in BASE_PATTERNS) for r in personal_data(table(spark, texts)).collect()}
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("name", ["repetition rules", "personal data", "quality", "toxicity", "pieces"])
def test_large_and_missing_ids_and_repeated_rows_stay(spark, name):
    """Operators that judge each row by itself return one row per row, with its id unchanged."""
    ids = [2**53 + 1, 2**53 + 1, None, None, 3]
    documents = spark.createDataFrame([(i, f"text number {n}", "en", "s", None, "x", 1) for n, i in enumerate(ids)], SCHEMA)
    own = {
        "toxicity": lambda d: toxicity(d, spark.createDataFrame([], "doc_id long, toxic int")),
        "pieces": lambda d: encoded(d, load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))),
    }
    found = {**OPERATORS, **own}[name](documents).select("doc_id").collect()
    assert Counter(r.doc_id for r in found) == Counter(ids)


def test_likeness_of_sets_of_very_different_sizes(spark):
    row = spark.range(1).select(likeness(F.array(F.lit(1)), F.sequence(F.lit(1), F.lit(100))).alias("near"))
    assert row.first().near == pytest.approx(0.01)
