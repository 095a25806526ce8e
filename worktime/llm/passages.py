"""Document quality from its passages, by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label.  Every passage
is encoded; gated attention (Ilse, Tomczak and Welling, 2018) learns from the
document labels how much each passage counts, and a logistic layer scores the
weighted sum.  The attention weights say which passages decided a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 100
N_FEATURES = 132
_NON_ASCII = 128


def passage_count(text: str | None) -> int:
    """The passages of a text, one at least."""
    return max(1, -(-len((text or "").encode("utf-8", "surrogatepass").split()) // PASSAGE_WORDS))


def passage_features(text: str | None) -> np.ndarray:
    """One row per passage of 100 words: how its bytes are spread, its word length and its variety.

    A text without words has one passage of zeros.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), N_FEATURES), np.float32)
    for row, start in zip(rows, range(0, len(words), PASSAGE_WORDS)):
        passage = words[start : start + PASSAGE_WORDS]
        data = b" ".join(passage)
        counts = np.bincount(np.minimum(np.frombuffer(data, np.uint8), _NON_ASCII), minlength=_NON_ASCII + 1)
        row[: _NON_ASCII + 1] = np.sqrt(counts / len(data))
        row[129:] = min(len(data) / len(passage) / 10, 5), len(set(passage)) / len(passage), len(passage) / PASSAGE_WORDS
    return rows


@dataclass(frozen=True)
class Training:
    """How the model is fitted; ``documents`` bounds the labelled rows it sees, ``passages`` all their passages together."""

    documents: int = 6_000
    passages: int = 384_000
    hidden: int = 24
    attention: int = 12
    steps: int = 400
    rate: float = 0.02
    decay: float = 1e-4
    seed: int = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class PassageModel:
    """Weights: e, e0 encode passages; v, u, w give the gated attention; c, c0 score the bag."""

    def __init__(self, weights: dict[str, np.ndarray], mean: np.ndarray, scale: np.ndarray):
        self.weights, self.mean, self.scale = weights, mean, scale

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags that begin at ``starts`` in the standardised passages ``x``, and what led to them."""
        p = self.weights
        h = np.tanh(x @ p["e"] + p["e0"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        logits = (t * g) @ p["w"]
        sizes = np.diff(np.append(starts, len(x)))
        a = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "sizes": sizes, "score": _sigmoid(z @ p["c"] + p["c0"])}

    def score(self, texts: list[str | None]) -> np.ndarray:
        bags = [passage_features(t) for t in texts]
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self.forward((np.concatenate(bags) - self.mean) / self.scale, starts)["score"]

    @staticmethod
    def fit(bags: list[np.ndarray], labels: np.ndarray, how: Training) -> PassageModel:
        """Minimise the log loss of the bags' labels with Adam over the whole sample."""
        rng = np.random.default_rng(how.seed)
        x = np.concatenate(bags)
        mean, scale = x.mean(axis=0), x.std(axis=0) + 0.01
        x = (x - mean) / scale
        starts = np.cumsum([0, *map(len, bags[:-1])])
        shape = {
            "e": (N_FEATURES, how.hidden), "e0": (how.hidden,), "v": (how.hidden, how.attention),
            "u": (how.hidden, how.attention), "w": (how.attention,), "c": (how.hidden,), "c0": (1,),
        }
        p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) * (k not in ("e0", "c0")) for k, s in shape.items()}
        model = PassageModel(p, mean, scale)
        first, second = ({k: np.zeros(s) for k, s in shape.items()} for _ in range(2))
        for step in range(1, how.steps + 1):
            gradient = model._gradient(x, starts, labels)
            for k in p:
                d = gradient[k] + how.decay * p[k]
                first[k] = 0.9 * first[k] + 0.1 * d
                second[k] = 0.999 * second[k] + 0.001 * d * d
                p[k] -= how.rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return model

    def _gradient(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.weights, self.forward(x, starts)
        error = (f["score"] - labels) / len(labels)
        dz = np.repeat(error[:, None] * p["c"], f["sizes"], axis=0)
        da = (dz * f["h"]).sum(axis=1)
        dl = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), f["sizes"]))
        dt = dl[:, None] * p["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = dl[:, None] * p["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (1 - f["h"] ** 2)
        return {
            "e": x.T @ dh, "e0": dh.sum(axis=0), "v": f["h"].T @ dt, "u": f["h"].T @ dg,
            "w": (f["t"] * f["g"]).T @ dl, "c": f["z"].T @ error, "c0": error.sum(keepdims=True),
        }


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed fifth by its id.  A NULL id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def highest_drawn(rows: int, wanted: int) -> int:
    """The 64-bit hash up to which about ``wanted`` of any number of ``rows`` lie; all of them if there are fewer."""
    return max((1 << 64) * min(wanted, rows) // max(rows, 1) - 1, 0) - (1 << 63)


def fit_quality(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> PassageModel | None:
    """Learn document quality (0 or 1) from labelled documents that are not held out.

    About ``how.documents`` labelled ids are drawn by hash, so the fit costs the
    same at any corpus size.  Every document gives all its passages; if they are
    more than ``how.passages`` together, fewer documents are taken.  Labels other
    than 0 and 1 are left out, and an id with both counts as 1.  Returns None if
    no labelled document is found.
    """
    known = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("_quality"))
    )
    drawn = known.withColumn("_order", F.xxhash64("doc_id", F.lit(how.seed))).where(
        F.col("_order") <= highest_drawn(known.count(), how.documents)
    )

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([passage_features(t.as_py()).tobytes() for t in texts], pa.binary())

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([passage_count(t.as_py()) for t in texts], pa.int64())

    # Broadcast: the drawn ids are bounded by how.documents.
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    passages = F.arrow_udf(count, "long")(F.col("text")).alias("passages")
    sizes = sorted(labelled.select("_order", passages).groupBy("_order").agg(F.max("passages")).collect())
    if not sizes:
        return None
    fitting = int(np.searchsorted(np.cumsum([n for _, n in sizes]), how.passages, "right"))
    last = sizes[max(1, fitting) - 1][0]
    rows = (
        labelled.where(F.col("_order") <= last)
        .select("doc_id", "_quality", F.arrow_udf(encode, "binary")(F.col("text")).alias("bag"))
        .dropDuplicates(["doc_id"])
        .collect()
    )
    rows.sort(key=lambda r: r["doc_id"])
    bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, N_FEATURES) for r in rows]
    return PassageModel.fit(bags, np.array([r["_quality"] for r in rows], float), how)


def score_quality(docs: DataFrame, model: PassageModel | None) -> DataFrame:
    """``docs`` with ``score``, 0 to 1; higher means that quality 1 is likelier.  Without a model it is 0.5.

    NULL and wordless texts are scored as one empty passage.  A column of
    ``docs`` named ``score`` is replaced.
    """
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score(texts.slice(i, 500).to_pylist()) for i in range(0, len(texts), 500)]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    kept = docs.drop("score")
    value = F.arrow_udf(score, "double")(F.col("text")) if model else F.lit(0.5)
    return kept.select(*kept.columns, value.alias("score"))


def quality_scores(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``accept`` on) of every document."""
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted")
    )
