"""Near-duplicates, languages, quality, personal data and source mixtures on small made-up rows."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from harvestry.llm import language, mixing, pii, quality, simhash

SCHEMA = "doc_id long, text string, source string, fingerprint string"


def frame(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else "a", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_comparing_all(spark):
    r = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(r.choices(words, k=250)) for _ in range(12)]
    texts = [None, "", " \n", "One two", "ONE TWO", *base, *base[:4]]
    for text in base[:3] * 30:  # crowds of near copies
        changed = text.split(" ")
        changed[r.randrange(250)] = "new"
        texts.append(" ".join(changed))
    got = simhash.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [g.fingerprint & (1 << 64) - 1 for g in got] == prints
    group = list(range(len(texts)))
    for _ in texts:  # smallest index reachable
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        if new == group:
            break
        group = new
    assert [g.component_id for g in got] == group


def test_every_pair_within_the_distance_shares_a_cell():
    r = np.random.default_rng(1)
    masks = np.array(simhash.cells(4)).astype(np.int64).view(np.uint64)
    one, low = np.uint64(1), np.uint64(0x5555555555555555)
    point = lambda f: (f | f >> one) & low | (f & f >> one & low) << one
    for _ in range(300):
        a = r.integers(0, 1 << 63, dtype=np.uint64) * np.uint64(2)
        b = a ^ np.bitwise_or.reduce(one << r.choice(64, 4, replace=False).astype(np.uint64))
        assert ((point(a) & masks) == (point(b) & masks)).any()


def test_near_duplicates_of_nothing(spark):
    assert simhash.near_duplicates(frame(spark, ["a"]).where("doc_id < 0")).count() == 0


LANGUAGES = {"x": "ba ko mi tu ra lo", "y": "schen unt ger ach ein", "z": "é ção ir que os la"}  # made-up languages


def made_up(lang, r):
    return " ".join("".join(r.choices(LANGUAGES[lang].split(), k=r.randint(1, 3))) for _ in range(40))


def test_languages_of_held_out_texts(spark):
    r = random.Random(2)
    rows = [(i, made_up(k, r), k) for i, k in enumerate(r.choices(list(LANGUAGES), k=300))]
    model = language.fit(spark.createDataFrame(rows[:150] + [(900, None, "x"), (901, "ba", None)], "id int, text string, lang string"))
    held = spark.createDataFrame(rows[150:] + [(999, None, "x"), (998, "12 !?", "y"), (997, "", "z")], "id int, text string, score string")
    got = {p.id: p for p in language.identify(held, model).collect()}
    assert np.mean([got[i].lang_pred == k for i, _, k in rows[150:]]) > 0.98
    assert {got[i].lang_pred for i in (997, 998, 999)} == {"und"} and all(0 <= p.score <= 1 for p in got.values())


@pytest.mark.parametrize("labels", [[], ["x"]])
def test_few_languages(spark, labels):
    model = language.fit(spark.createDataFrame([("ba ko", k) for k in labels], "text string, lang string"))
    assert model.predict("ba ko mi")[0] == (labels or ["und"])[0]


def test_codewords_lie_apart():
    for n in (2, 4, 9, 40):
        code = language.codewords(n)
        assert len({tuple(row) for row in code}) == n


def test_measures_of_a_text():
    text = "a b c d e f a b c d e\nx #%\nx #%\n\n \n"
    m = dict(zip(quality.MEASURES, quality.measure(text)))
    assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == (15, 17, 4, 1, 10)
    assert quality.measure(None) == quality.measure("") == (0,) * len(quality.MEASURES)


def test_quality_keeps_prose_and_drops_junk(spark):
    r = random.Random(4)
    prose = lambda: " ".join(made_up("x", r).split()[:r.randint(8, 20)]).capitalize() + "."
    good = ["\n".join(prose() for _ in range(8)) for _ in range(200)]
    junk = [re.sub(" ", "%%% ", t) for t in good[:12]] + [re.sub(r"\.? ", "!! ", t).upper() + "!!" for t in good[12:24]]
    texts = [*good, *junk, None, "", "too short"]
    got = [q.kept for q in quality.score_quality(frame(spark, texts)).orderBy("doc_id").collect()]
    assert all(got[:200]) and not any(got[200:])
    assert quality.score_quality(frame(spark, ["a"]).where("doc_id < 0")).count() == 0


# Made-up personal data.
PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}", r"[0-9](?:[ -]?[0-9])+",
            r"\+[0-9][ ().0-9-]+[0-9]")


def fits(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return (True, all(int(p) <= 255 for p in value.split(".")) if kind == 1 else False, 12 <= len(digits) <= 19 and luhn,
            9 <= len(digits) <= 15)[kind]


def test_anchors_find_what_plain_patterns_find():
    r = random.Random(5)
    parts = [*"abA.@-+ ()0123456789 .", "4111111111111111", "1.2.3.4", "a@b.cc", "+1 (555) 123-4567"]
    for _ in range(20_000):
        text = "".join(r.choices(parts, k=r.randint(1, 40)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if fits(k, m[0]))
        assert [s for s in pii.spans(text) if s[1] < 4] == want, text


def test_personal_data_is_redacted(spark):
    texts = ["mail jo@ex.org now", 'token = "ab12cd34ef56"', "see https://jo:pw@ex.org/x", "see https://ex.org/x", None, "", "plain text 12"]
    got = [d.text for d in pii.redact_personal_data(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["mail <EMAIL> now", 'token = "<ACCOUNT>"', "see <ADDRESS>", "see https://ex.org/x", None, "", "plain text 12"]


def test_printed_ibans_and_numbers_without_a_separator():
    # Made-up texts; the IBANs are the published examples.
    for text, value in [
        ("IBAN: DE89 3704 0044 0532 0130 00 and thanks", "DE89 3704 0044 0532 0130 00"),
        ("my iban is below\nIBAN GB82 WEST 1234 5698 7654 32.", "GB82 WEST 1234 5698 7654 32"),
        ("iban=DE89370400440532013000", "DE89370400440532013000"),
        ("iban: XX12345678", "XX12345678"),
        ("account number 12345678", "12345678"),
        ("Account 12345678, please", "12345678"),
        ("account no. 1234 5678 90 is mine", "1234 5678 90"),
        ("account: 1234 5678", "1234 5678"),
        ("account: ab12cd34", "ab12cd34"),
        ("passport number C0123456", "C0123456"),
        ("SSN 078-05-1120", "078-05-1120"),
    ]:
        assert [text[a:b] for a, k, b in pii.spans(text) if k == pii.ACCOUNT] == [value], text
        assert value not in pii.redact(text)
    for text in ("an account of 12 pages", "account 2024 was good", "IBAN DE88 3704 0044 0532 0130 00", "the passport office"):
        assert not [s for s in pii.spans(text) if s[1] == pii.ACCOUNT], text


def test_mixture_evens_sources_out_within_the_limit(spark):
    sources = ["big"] * 600 + ["mid"] * 200 + ["small"] * 100 + [None] * 100
    docs = frame(spark, ["w " * 10] * 1000, sources).union(frame(spark, [None, ""]))
    got = mixing.mix_sources(docs, mixing.Target(repetition=3.0)).toPandas()
    sizes = got.groupby("source", dropna=False).size()
    assert sizes["big"] == 600 and 290 <= sizes[sizes.index.isna()].iloc[0] <= 300 and 290 <= sizes["small"] <= 300
    assert set(range(1000)) <= set(got.doc_id) and got.groupby("doc_id").size().max() <= 4  # ids 0 and 1 occur twice
    assert got.position.between(0, 1).all()


def test_every_stretch_of_a_mixture_holds_all_sources(spark):
    docs = frame(spark, ["w " * 10] * 4000, ["a"] * 2000 + ["b"] * 1200 + ["c"] * 800)
    got = mixing.mix_sources(docs, mixing.Target(repetition=1.5)).toPandas()
    assert got.position.nunique() > 0.95 * len(got)
    whole = got.source.value_counts(normalize=True)
    for _, part in got.groupby((got.position * 10).clip(upper=9).astype(int)):
        assert (part.source.value_counts(normalize=True) - whole).abs().max() < 0.12


def test_blocks_take_every_place_once_in_each_pass(spark):
    blocks = spark.range(4096).crossJoin(spark.range(3).toDF("pass_no"))
    got = blocks.withColumn("turn", mixing.turn(F.col("id"), F.lit(4096), F.col("pass_no"))).toPandas()
    orders = [tuple(p.sort_values("id").turn) for _, p in got.groupby("pass_no")]
    assert all(sorted(o) == list(range(4096)) for o in orders) and len(set(orders)) == 3
    assert all(abs(np.corrcoef(o, range(4096))[0, 1]) < 0.1 for o in orders)


def test_mixture_meets_an_entropy_and_a_budget(spark):
    docs = frame(spark, ["w " * 10] * 1000, ["a"] * 900 + ["b"] * 100)
    got = mixing.mix_sources(docs, mixing.Target(entropy=0.6), budget=5000).toPandas()
    shares = got.source.value_counts(normalize=True)
    assert abs(-(shares * np.log(shares)).sum() - 0.6) < 0.01 and 495 <= len(got) <= 500
    assert mixing.mix_sources(docs.where("doc_id < 0"), mixing.Target(repetition=2.0)).count() == 0


def test_a_large_budget_does_not_lift_the_repetition_limit(spark):
    docs = frame(spark, ["w " * 10] * 1000, ["a"] * 900 + ["b"] * 100)
    got = mixing.mix_sources(docs, mixing.Target(repetition=2.0), budget=100_000).toPandas()
    assert got.groupby("doc_id").size().max() == 2 and 180 <= (got.source == "b").sum() <= 200
    small = mixing.mix_sources(docs, mixing.Target(repetition=2.0), budget=2000).toPandas()
    assert 190 <= len(small) <= 200  # a small budget still counts
