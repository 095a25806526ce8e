"""The corpus operators as users call them: exhaustive versions, odd rows, empty tables and columns with clashing names."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from worktime.llm import decontamination, licences, mixing, passages, quality, simhash, url_filter, warc
from worktime.sources.tables import table_path
from worktime.sources.workspace import new_run_dir

DOCS = "doc_id long, text string, source string, lang string, n_chars long"
WORDS = "stone river lamp green walks seven often paper under light cloud honest table winter goes north quick bread".split()


def prose(seed, n):
    """Made-up running text, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(pick.choices(WORDS, k=n)) + f" end{seed}."


def small_corpus():
    passage = " ".join(f"quiz{i}" for i in range(30))
    rows = [(i, prose(i, 60), "abc"[i % 3], "en", None) for i in range(30)]
    rows += [(100, prose(1, 60), "a", "en", None), (101, f"{prose(101, 40)} {passage} {prose(102, 40)}", "b", "en", None)]
    rows += [(102, None, None, None, None), (103, "", "a", "en", 0), (104, " \n ", "a", "en", 3), (None, prose(104, 60), None, "en", None)]
    return rows, [(1, passage), (2, None), (None, "no such passage in any of the texts here at all")]


def test_pipeline_keeps_clean_documents_and_removes_copies_and_leaks(spark):
    root = new_run_dir(spark, "corpus-test")
    rows, items = small_corpus()
    spark.createDataFrame(rows, DOCS).write.parquet(table_path(root, "documents"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(table_path(root, "benchmark"))
    docs, left = spark.read.parquet(table_path(root, "documents")), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        left.append({r.doc_id for r in docs.collect()})
    clean = {*range(30), None}
    assert left == [clean | {100, 101}, clean | {101}, clean]
    index = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in index} <= clean and all(r.n_tokens > 60 for r in index)
    ends = sorted((r.start, r.start + r.n_tokens) for r in index)
    assert [a for a, _ in ends] == [0, *(b for _, b in ends[:-1])]


def test_every_stage_takes_an_empty_table(spark):
    root = new_run_dir(spark, "corpus-test")
    spark.createDataFrame([], "item_id long, text string").write.parquet(table_path(root, "benchmark"))
    empty = spark.createDataFrame([], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0, name


OPERATORS = {
    "quality rules": lambda docs: quality.quality_signals(docs),
    "near duplicates": lambda docs: simhash.near_duplicate_groups(docs),
    "leaks": lambda docs: decontamination.mark_leaks(docs, docs.selectExpr("doc_id as item_id", "text").where("doc_id < 3")),
    "mix": lambda docs: mixing.mix(docs),
    "scores": lambda docs: passages.score_quality(docs, passages.fit_quality(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))),
    "licences": lambda docs: licences.scan_licences(docs),
    "addresses": lambda docs: url_filter.judge_urls(docs.withColumn("url", F.lit("http://a.example.org/b"))).drop("url"),
}
CLASHING = ["key", "plan", "threshold", "whole", "place", "fp", "row", "doc", "component", "node", "line", "at", "words", "item_id"]


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_and_repeated_rows_stay(spark, name):
    rows = small_corpus()[0][:8] + small_corpus()[0][-4:]
    docs = spark.createDataFrame(rows + rows[:2], DOCS).select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING])
    result = OPERATORS[name](docs)
    assert Counter(map(tuple, result.select(*docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_threshold_takes_the_documents_first_in_line(spark):
    """A source's extra documents are those with the smallest hashes, up to the one where the budget ends."""
    docs = spark.createDataFrame([(i, prose(i, 1 + i * 7 % 50), "ab"[i % 4 == 0]) for i in range(400)], "doc_id long, text string, source string")
    rows = mixing.mix(docs).withColumn("place", F.xxhash64(F.lit(7), "doc_id", "text")).collect()
    for source in "ab":
        line = sorted((r for r in rows if r.source == source), key=lambda r: r.place % 2**64)
        left = line[0].target - (whole := line[0].target // line[0].source_size) * line[0].source_size
        for r in line:
            more = left > 0 and 2 * left >= r["size"]
            assert r.repeats == whole + more
            left = left - r["size"] if more else 0


def test_revisits_equal_a_search_through_all_pages(spark):
    pick = random.Random(4)
    rows = [(i, f"http://h/{i}", pick.choice(["", "x", "yy", "é", "long " * 50, None])) for i in pick.sample(range(1000), 60)]
    got = warc.resolve_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"), min_bytes=2).collect()
    expected = set()
    for page, _, html in rows:
        body = html or ""
        first = min(p for p, _, other in rows if (other or "") == body)
        original = len(body.encode()) < 2 or page == first
        expected.add((page, "response" if original else "revisit", None if original else first, body if original else None))
    assert {(r.page_id, r.record_type, r.refers_to, r.payload) for r in got} == expected and len(got) == len(rows)


def test_terms_equal_searching_for_each_one(spark):
    policy = url_filter.UrlPolicy()
    terms, pick = [*policy.strict, *policy.soft], random.Random(6)
    glue = ["/", "-", ".", "x", "7", "_", "é"]
    urls = ["http://h.org/" + "".join(pick.choice(terms + WORDS) + pick.choice(glue) for _ in range(4)) for _ in range(300)]
    for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), policy).collect():
        found = {t for t in terms if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", r.url.split("://")[1].lower())}
        assert set(r.terms) == found
        assert r.verdict == ("block" if found & set(policy.strict) or len(found) >= policy.soft_hits else "allow")


def test_best_licence_equals_comparing_all_templates():
    templates = [("A", prose(1, 12)), ("B", prose(2, 12)), ("C", prose(1, 12) + " and more words follow here"), ("D", "one two one two one two")]
    index, pick = licences.LicenceTemplates(templates, 0.6), random.Random(8)

    def pairs(text):
        words = re.findall(r"\w+", text.lower())
        return Counter(zip(words, words[1:]))

    for _ in range(300):
        words = pick.choice(templates)[1].split()
        for _ in range(pick.randrange(6)):
            words[pick.randrange(len(words))] = pick.choice(WORDS)
        unit = " ".join(words[pick.randrange(3) :])
        dice = max(2 * (pairs(unit) & pairs(t)).total() / (pairs(unit).total() + pairs(t).total()) for _, t in templates)
        best = index.best(unit)
        assert (best.dice if best else None) == (pytest.approx(dice) if dice >= 0.6 else None)
