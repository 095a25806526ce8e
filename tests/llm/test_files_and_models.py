"""Token files, archives, mixing and the passage model: round trips, totals and held-out accuracy."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from worktime.llm import mixing, passages, token_files, warc
from worktime.llm.encoding import TextEncoder
from worktime.llm.queries import tokenizer_file
from worktime.sources.workspace import new_run_dir

TEXTS = ["Plain words here.", None, "", "  two  gaps\n and a\nline ", "it's <|endoftext|> é 𝒳", "same", "same", "long word " * 3000]


def test_token_files_give_back_every_text(spark):
    rows = [(9 - i if i else None, t, f"s{i}") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    path = new_run_dir(spark, "tokens-test")
    token_files.write_tokens(docs, path, tokenizer_file(), metadata=("source",))
    stored = token_files.read_tokens(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r[2]: plain.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows}
    assert [r["doc_id"] for r in stored] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    start = 0
    for r in stored:
        assert r["tokens"] == ids[r["source"]] and r["start"] == start
        start += r["n_tokens"]
    index = {r["doc_id"]: r["ids_crc32"] for r in token_files.token_index(spark, docs, tokenizer_file()).collect()}
    assert index == {r[0]: zlib.crc32(np.array(ids[r[2]], "<u4").tobytes()) for r in rows}
    assert token_files.token_index(spark, docs.limit(0), tokenizer_file()).count() == 0


def test_words_encode_as_in_their_texts():
    parts = [" ", " ", "  ", "\n", "\n\n", "\t", "\f", "\x1c", "\xa0", "a", "the", "'s", "é", "中", "½", ".", ",", "..", ".,", "12", "<|endoftext|>", "😀", "\0"]
    plain = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    pick = random.Random(5)
    for _ in range(300):
        texts = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(10)]
        wanted = [plain.encode(t, add_special_tokens=False).ids + [2] for t in texts]
        assert encoder.encode(pa.array([*texts, None], pa.string()), 2).to_pylist() == [*wanted, [2]]


def test_archives_store_equal_payloads_once(spark):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n"
    rows = [(3, "http://a/\r\nX: y", page), (1, "http://b/", page), (1, "http://b/", page), (7, None, None), (8, "u", ""), (5, "v", "other\n"), (None, "w", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_run_dir(spark, "warc-test")
    warc.write_warc(warc.resolve_revisits(pages), path)
    records = warc.read_warc(spark, path).collect()
    assert len(records) == len(rows)
    assert {(r["page_id"], r["payload"]) for r in records if r["record_type"] == "response"} == {(1, page), (7, ""), (5, "other\n")}
    assert sorted((str(r["page_id"]), r["refers_to"]) for r in records if r["record_type"] == "revisit") == [("1", 1), ("3", 1), ("8", 7), ("None", 1)]
    digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
    listed = warc.archive_pages(spark, pages).collect()
    assert {(r["payload_bytes"], r["payload_digest"]) for r in listed if r["refers_to"] == 1} == {(len(page.encode()), digest)}
    assert warc.archive_pages(spark, pages.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    shape = {"a": 900, "b": 300, "c": 20, None: 400}
    rows = [(i, s, " ".join(["w"] * rng.randrange(1, 60))) for s, n in shape.items() for i in range(n)] + [(1, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    parts = {}
    for r in mixing.mix(docs).collect():
        p = parts.setdefault(r["source"], {"size": 0, "taken": 0, "target": r["target"]})
        p["size"] += r["size"]
        p["taken"] += r["size"] * r["repeats"]
        assert 0 <= r["repeats"] <= 3
    assert abs(sum(p["target"] for p in parts.values()) - sum(p["size"] for p in parts.values())) < 1e-6
    assert parts["c"]["target"] == 3 * parts["c"]["size"] and parts["empty"]["taken"] == 0
    assert parts[None]["target"] == 2 * parts["a"]["target"]  # fifth in order, so the weights have started again
    assert all(abs(p["taken"] - p["target"]) <= 60 for p in parts.values())
    assert sorted(mixing.mix_report(docs).collect()) == sorted(mixing.mix_report(docs.repartition(5)).collect())


def test_passage_model_on_held_out_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = passages.quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    right = sum(r["predicted"] == r["quality"] for r in scores)
    assert len(scores) > 50 and right >= 0.95 * len(scores)


def test_attention_gradient():
    rng = np.random.default_rng(0)
    bags = [rng.normal(size=(n, passages.N_FEATURES)).astype(np.float32) for n in (1, 3, 2)]
    labels = np.array([1.0, 0.0, 1.0])
    model = passages.PassageModel.fit(bags, labels, passages.Training(steps=1))
    x, starts = np.concatenate(bags).astype(float), np.array([0, 1, 4])
    gradient = model._gradient(x, starts, labels)

    def loss():
        p = model.forward(x, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, index in (("e", (5, 2)), ("v", (1, 1)), ("u", (0, 3)), ("w", (2,)), ("c", (4,)), ("c0", (0,))):
        weight = model.weights[name]
        weight[index] += 1e-5
        up = loss()
        weight[index] -= 2e-5
        down = loss()
        weight[index] += 1e-5
        assert abs((up - down) / 2e-5 - gradient[name][index]) < 1e-6


def test_training_reads_whole_documents(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(passages.PassageModel, "fit", lambda bags, labels, how: seen.append([len(b) for b in bags]))
    docs = spark.createDataFrame([(i, "word " * 7_000) for i in range(20)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    trained = labels.where(~passages.held_out(labels["doc_id"])).count()
    passages.fit_quality(docs, labels)
    passages.fit_quality(docs, labels, passages.Training(passages=150))
    assert seen == [[70] * trained, [70, 70]]


def test_training_rows_are_drawn_from_any_number_of_labels():
    for rows in (6_000, 10_000_000, 10_000_000_000, 10**15):
        share = (passages.highest_drawn(rows, 6_000) + 2**63 + 1) / 2**64
        assert abs(share * rows - 6_000) < 1
    assert passages.highest_drawn(10, 6_000) == 2**63 - 1
