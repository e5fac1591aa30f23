"""The draw by likeness, the manifest and the licence scan against plain versions over the same rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from harvestry.llm import jobs, licenses, manifest, target_sampling

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, place int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made-up texts: odd spacing, letters of several bytes, licence lines, nothing at all.
TEXTS = [
    None, "", " \n\t", "Größe ßtraße ÉA 12a-3b", "The MIT License. the mit\nlicense GENERAL public license",
    "mit license " * 40, "a\nb\nc " * 30, "Apache License apache license", "x" * 3000 + " y " + "\n",
    "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "word " * 25,
]


def documents(spark, rows=2600):
    """One source holds most rows, enough for several blocks."""
    made = []
    for i in range(rows):
        text = TEXTS[i % len(TEXTS)]
        if i % 5 == 0 and text:
            text = f"{text} number {i}\n{i % 7}"
        source = None if i % 41 == 0 else "Ä" if i % 43 == 0 else f"s{i % 3}" if i % 6 == 0 else "hot"
        made.append((i * 7, text, ["en", None][i % 2], source, len(text) if text else None, "x", i))
    return spark.createDataFrame(made, DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark).write.parquet(f"{path}/documents.parquet")
    targets = [(1, "the mit license number 12"), (2, None), (3, "Größe ßtraße word word"), (3, "word")]
    spark.createDataFrame(targets, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_target_sample_equals_plain_counting(spark, folder):
    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(f).encode()) % 10000 for n in (1, 2) for f in zip(*(w[i:] for i in range(n)))]

    rows = jobs.load(spark, folder, "documents").collect()
    s = Counter(b for r in rows for b in features(r.text))
    t = Counter(b for r in jobs.load(spark, folder, "benchmark").collect() for b in features(r.text))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in s}
    wanted, long_enough = {}, []
    for r in rows:
        found = features(r.text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        wanted[r.doc_id] = [len(found), weight, score, None]
        if len(words(r.text)) >= 20:
            long_enough.append((-score, r.doc_id))
    for rank, (_, doc_id) in enumerate(sorted(long_enough)[:25 * len(long_enough) // 100], 1):
        wanted[doc_id][3] = rank
    got = jobs.target_sample(spark, folder)
    assert [c for c, kind in got.dtypes if kind == "bigint"] == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got.collect()} == wanted


def test_documents_like_the_target_are_drawn_first(spark):
    rows = [(i, ("alpha beta gamma " if i % 10 == 0 else f"other{i % 7} words here ") * 20) for i in range(300)]
    target = spark.createDataFrame([("alpha beta gamma " * 500,)], "wanted string")
    drawn = target_sampling.resample(spark.createDataFrame(rows, "id long, body string"), target, share=10, key="id",
                                     text="body", target_text="wanted").where("rank is not null").collect()
    assert len(drawn) == 30 and sum(r.id % 10 == 0 for r in drawn) > 20


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes, path=None):
    """The top of a tree, and the digests beside the path from the node numbered ``path``."""
    beside = []
    while len(nodes) > 1:
        if path is not None:
            start = path - path % 3
            beside.append((nodes[start:path], nodes[path + 1:start + 3]))
            path //= 3
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def test_manifest_equals_a_plain_tree(spark, folder):
    def leaf(r, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))

    rows = sorted(jobs.load(spark, folder, "documents").collect(), key=lambda r: r.doc_id)
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: [r for r in rows if r.source == s] for s in sources}
    subroots = [plain_tree([leaf(r, r.text) for r in members[s]])[0] for s in sources]
    root = plain_tree(subroots)[0]
    got = {r.doc_id: r for r in jobs.verified_manifest(spark, folder).collect()}
    assert len(got) == len(rows)
    for number, source in enumerate(sources):
        leaves = [leaf(r, r.text) for r in members[source]]
        upper = plain_tree(subroots, number)[1]
        for place in {*range(0, len(leaves), 97), len(leaves) - 1}:
            r = members[source][place]
            beside = plain_tree(leaves, place)[1] + upper
            text = r.text.replace("\n", "") if r.text and zlib.crc32(str(r.doc_id).encode()) % 2 == 0 else r.text
            folded = leaf(r, text)
            for left, right in beside:
                folded = sha("".join([*left, folded, *right]))
            assert tuple(got[r.doc_id]) == (
                r.doc_id, leaves[place], subroots[number], root, sha("".join("".join(a + b) for a, b in beside)), folded, folded == root)


def test_proofs_hold_for_repeated_rows_and_missing_keys(spark):
    rows = [(None, "a", "x"), (None, "a", "x"), (2, None, None), (9007199254740993, "a", "y"), (3, "b", "z")]
    checked = manifest.manifest(spark.createDataFrame(rows, "id long, place string, total string"),
                                fields=("id", "total"), key="id", group="place").collect()
    assert sorted((r.id for r in checked), key=lambda i: i or 0) == [None, None, 2, 3, 9007199254740993]
    assert all(r.verified and manifest.follow(r.leaf, r.proof) == r.root for r in checked)
    assert len({(r.leaf, r.proof) for r in checked}) == 5


def test_a_version_shares_all_nodes_off_the_path():
    leaves = [sha(str(i)) for i in range(20)]
    tree = manifest.Tree(leaves, 20)
    copied = tree.version(7, sha("new"))
    changed = manifest.Tree([*leaves[:7], sha("new"), *leaves[8:]], 20)
    assert copied == [level[7 // 3 ** n] for n, level in enumerate(changed.levels)]
    assert sum(a != b for x, y in zip(tree.levels, changed.levels) for a, b in zip(x, y)) == len(copied)


def test_license_places_equal_a_plain_search(spark, folder):
    wanted = {}
    for r in jobs.load(spark, folder, "documents").collect():
        w = words(r.text)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(w))
                  if w[i:i + len(phrase.split())] == phrase.split()]
        starts = [p for p, _ in places]
        wanted[r.doc_id] = (len(w), len(places), min(starts, default=None), max(starts, default=None),
                            ",".join(sorted({label for _, label in places})))
    got = jobs.document_licenses(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got} == wanted
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)
    assert {"apache,apache-2.0", "mit"} <= {r.labels for r in got}


def test_templates_accept_exact_wording_only():
    accepts = lambda template, text: licenses.Automaton(template).match(licenses.spaced(text).split(), 0)
    template = "Use by {2} is [hereby [freely]] granted"
    assert accepts(template, "USE, by A. B. is hereby freely granted!") == 8
    assert accepts(template, "use by is granted") == 4
    for wrong in ("use by a b c is granted", "use by a is not granted", "use by a is freely granted", "use by a is hereby"):
        assert accepts(template, wrong) is None
    assert accepts("licensed under it [version 2]", "licensed under it version 2 now") == 5
    for bad in ("[may] be used", "use [it", ""):
        with pytest.raises(ValueError):
            licenses.Automaton(bad)


def test_every_template_accepts_its_own_wording():
    for template in licenses.TEMPLATES:
        plain = re.sub(r"\{\d+\}", "Somebody", re.sub(r"[\[\]]", "", template.wording))
        words_ = licenses.spaced(plain).split()
        assert licenses.Automaton(template.wording).match(words_, 0) == len(words_), template.name


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, 1).limit(0)
    target = spark.createDataFrame([], "text string")
    assert target_sampling.resample(none, target).count() == 0
    assert manifest.manifest(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
