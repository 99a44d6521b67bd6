"""Operators over whole document tables against plain brute-force versions."""

from __future__ import annotations

import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokes.llm import repeats
from spokes.llm.common import saved
from spokes.llm.components import components
from spokes.llm.decontamination import contamination
from spokes.llm.fingerprints import differences, fingerprint, likeness
from spokes.llm.language import fit_languages, identify_languages
from spokes.llm.quality import fit_labelled, score_quality
from spokes.llm.repeats import remove_repeats
from spokes.llm.similarity import shingle_counts, similar_documents, similar_links, tree_links

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    """The given texts with odd ones: null, empty, blank, one word, repeated words and a clashing column."""
    odd = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "Word"), (-5, "word"), (-6, "no no " * 500), (-7, "no no " * 501)]
    given = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    return given.union(spark.createDataFrame(odd, given.schema)).withColumn("n_hit", F.lit("mine")).repartition(5)


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(docs):
    sets = {r.doc_id: plain_shingles(r.text) for r in docs.collect()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert similar_documents(docs.limit(0)).count() == 0


def test_no_table_of_documents_is_sent_to_every_task(docs, capsys):
    similar_links(docs, saved(shingle_counts(docs))).explain("extended")
    assert "strategy=broadcast" not in capsys.readouterr().out


def test_tree_links_agree_with_all_pairs():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64))
    sets = [np.unique(np.r_[base[rng.random(len(base)) > cut], rng.integers(0, 2**63, int(300 * cut), dtype=np.uint64)])
            for cut in rng.uniform(0, 0.2, 60)]

    def joined(links):
        root = list(range(60))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i in range(60) if root[i] == r) for r in root}

    pairs = [(a, b) for a in range(60) for b in range(a) if 9 * len(np.intersect1d(sets[a], sets[b])) >= 4 * (len(sets[a]) + len(sets[b]))]
    assert joined(tree_links(sets)) == joined(pairs)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(chain).collect()}
    assert {found.get(i, i) for i in range(41)} == {0} and found.get(101) == 100


def test_remove_repeats(docs):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(texts[i][at:at + 50], i)
    for row in remove_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < row.doc_id:
                gone[at:at + 50] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        assert (bytes(row.kept), row.n_removed, row.n_spans) == (kept, gone.sum(), (gone[:-1] & ~np.r_[False, gone[:-2]]).sum() if text else 0)


def test_repeats_are_found_without_moving_texts(docs, capsys):
    plans = []

    def noted(df):
        df.explain("extended")
        plans.append(capsys.readouterr().out)
        return saved(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(repeats, "saved", noted)
        repeats.repeated_spans(docs)
    assert len(plans) == len(repeats.SHORT) and not any("Join" in p for p in plans)


def test_saved_tables_leave_no_shuffle_files(spark):
    def files():
        root = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {str(f) for f in root.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before = files()
    table = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    end = time.monotonic() + 10
    while files() - before and time.monotonic() < end:  # Spark deletes them in the background
        time.sleep(0.1)
    assert not files() - before and table.count() == 7


def test_contamination(spark, docs, sf_small):
    items = spark.read.parquet(f"{sf_small}/benchmark.parquet").union(
        spark.createDataFrame([(901, "Word"), (902, None), (903, "..."), (904, "no no no")], "item_id long, text string"))
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item in items.collect():
        words = split(item.text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at:at + 10])].add(str(item.item_id))
    for row in contamination(docs.drop("n_hit"), items).collect():
        words, hit, found = split(row.text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if (window := tuple(words[at:at + size])) in windows:
                    hit.update(range(at, at + size))
                    found |= windows[window]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))


def test_languages_of_texts_held_out(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    found = identify_languages(docs.where("doc_id % 4 = 1"), fit_languages(docs.where("doc_id % 4 <> 1")))
    rows = found.select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    mixed = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_languages(mixed, fit_languages(docs)).collect()} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs.limit(0))).select("lang_pred").collect()} == {"und"}


def test_every_language_of_a_text_is_found(spark):
    # made-up languages, each of one word
    words = {f"l{i}": f"{c * 3}{d * 2} " * 100 for i, (c, d) in enumerate(zip("abcdef", "uvwxyz"))}
    model = fit_languages(spark.createDataFrame([(t, n) for n, t in words.items()], "text string, lang string"))
    found = identify_languages(spark.createDataFrame([("".join(words.values()),)], "text string"), model).first()
    assert {x.lang for x in found.languages} == set(words) and abs(found.score - 1 / 6) < 0.02


def test_quality_of_texts_held_out(spark, sf_medium):
    docs, labels = (spark.read.parquet(f"{sf_medium}/{t}.parquet") for t in ("documents", "labels"))
    ordered = []
    for fold in range(5):  # each holds about ten bad texts only
        model = fit_labelled(docs.where(F.col("doc_id") % 5 != fold), labels)
        rows = score_quality(docs.where(F.col("doc_id") % 5 == fold), model).join(labels, "doc_id").select("quality", "score").collect()
        good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
        ordered.append(np.mean([[g > b for b in bad] for g in good]))
    assert np.mean(ordered) > 0.95, ordered
    assert score_quality(docs.limit(3), fit_labelled(docs, labels.limit(0))).first().score == 0.5


def test_quality_learns_from_whole_texts(spark):
    # made-up texts that differ only far behind their beginning
    same = "the same beginning " * 2000
    tails = {1: "calm rivers carry boats", 0: "CLICK cheap $$$ offers"}
    rows = [(i, same + f"{tails[i % 2]} {i} " * 400, i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(docs.where("doc_id >= 40"), fit_labelled(docs.where("doc_id < 40").drop("quality"), docs.select("doc_id", "quality")))
    assert scored.where("(score > 0.5) = (quality = 1)").count() == 20


def test_quality_scores_follow_the_shares_of_all_labels(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    # made-up labels that no text explains: nine of ten are good
    labels = docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 10 > 0).cast("int").alias("quality"))
    share, n_bad = labels.agg(F.avg("quality"), F.sum(1 - F.col("quality"))).first()
    model = fit_labelled(docs, labels, per_label=n_bad)
    assert abs(score_quality(docs, model).agg(F.avg("score")).first()[0] - share) < 0.1


def test_fingerprints_locate_an_edit():
    text = "".join(f"Line {i} holds a few words, and then some more.\n" for i in range(60))
    edited = text.replace("Line 30 holds", "Line 30 had")
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    gone, new, shared = differences(fingerprint(text), fingerprint(edited))
    assert 1 <= len(gone) <= 3 and 1 <= len(new) <= 3 and shared > 100
    assert likeness(fingerprint(text), fingerprint("")) == 0 and fingerprint(None) == fingerprint("")
