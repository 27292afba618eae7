"""Quality scores of documents by attention-based multiple-instance learning.

Labels say whether a document is good, not which of its passages make it so. Every passage is encoded; a gated
attention network weighs the passages, and the weighted sum of their codes gives the document's score. All parts are
learned together from the labels of whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.textbytes import GRAPHIC, hash_runs, runs, slices, text_bytes

#: Words of a passage. Longer documents than :data:`MOST_PASSAGES` such passages are cut into as many longer ones.
PASSAGE_WORDS = 64
MOST_PASSAGES = 64
#: Buckets for pairs of neighbouring bytes and for words.
BYTE_BUCKETS, WORD_BUCKETS = 128, 128
WIDTH = BYTE_BUCKETS + WORD_BUCKETS + 3
#: Documents with at least this score count as good.
GOOD = 0.7
#: Labelled documents that a model learns from.
TRAINING_DOCUMENTS = 4_000


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage, and where each text's passages begin (one more than texts).

    Features are the shares of hashed byte pairs and words (square roots, so that rare ones count), of words that repeat
    the one before, of different words, and the length. A text without words is one passage.
    """
    data, offsets = text_bytes(texts)
    starts, ends = runs(data, offsets, GRAPHIC)
    first = np.searchsorted(starts, offsets)
    n_words = np.diff(first)
    size = np.maximum(PASSAGE_WORDS, -(-n_words // MOST_PASSAGES))
    begins = np.concatenate([[0], np.cumsum(np.maximum(-(-n_words // size), 1))])
    text = np.repeat(np.arange(len(n_words)), n_words)
    place = np.arange(len(starts)) - first[text]
    passage, total = begins[text] + place // size[text], int(begins[-1])

    def shares(place: np.ndarray, bucket: np.ndarray, buckets: int) -> np.ndarray:
        counts = np.bincount(place * buckets + bucket, minlength=total * buckets).reshape(total, buckets)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    words = hash_runs(data, starts, ends)
    opening = np.zeros(total, np.int64)  # the first byte of each passage
    opening[begins[:-1]] = offsets[:-1]
    opening[passage[(place % size[text] == 0) & (place > 0)]] = starts[(place % size[text] == 0) & (place > 0)]
    following = np.append(data[1:], np.zeros(min(len(data), 1), np.uint8))
    following[offsets[1:][offsets[1:] > 0] - 1] = 0
    pairs = data | following.astype(np.uint32) << np.uint32(8)
    owner = np.repeat(np.arange(total), np.diff(opening, append=len(data)))
    bucket = (pairs * np.uint32(0x9E3779B1) >> np.uint32(32 - (BYTE_BUCKETS - 1).bit_length())).astype(np.int64)
    length = np.maximum(np.bincount(passage, minlength=total), 1)
    repeats = np.bincount(passage[1:][(words[1:] == words[:-1]) & (passage[1:] == passage[:-1])], minlength=total)
    order = np.lexsort((words, passage))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    different = np.bincount(passage[order][fresh], minlength=total)
    extra = np.stack([repeats / length, different / length, np.log1p(length) / 10], axis=1)
    word_bucket = (words >> np.uint64(64 - (WORD_BUCKETS - 1).bit_length())).astype(np.int64)
    return np.concatenate([shares(owner, bucket, BYTE_BUCKETS), shares(passage, word_bucket, WORD_BUCKETS), extra], axis=1).astype(np.float32), begins


@dataclass
class QualityModel:
    """Weights: ``code`` turns features into codes, ``gate_tanh``, ``gate_sigmoid`` and ``attend`` weigh passages, ``out`` scores the sum."""

    code: np.ndarray
    gate_tanh: np.ndarray
    gate_sigmoid: np.ndarray
    attend: np.ndarray
    out: np.ndarray

    @staticmethod
    def start(prior: float, codes: int = 24, gates: int = 12, seed: int = 1) -> QualityModel:
        random = np.random.default_rng(seed)
        draw = lambda a, b: random.normal(0, a ** -0.5, (a, b))
        out = np.zeros(codes + 1)
        out[-1] = np.log(prior / (1 - prior))
        return QualityModel(draw(WIDTH + 1, codes), draw(codes + 1, gates), draw(codes + 1, gates), np.zeros(gates), out)

    def weights(self) -> list[np.ndarray]:
        return [self.code, self.gate_tanh, self.gate_sigmoid, self.attend, self.out]

    def forward(self, passages: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        """Codes, gates, attention and the score of each document; ``begins`` has one more entry than documents."""
        codes = _with_one(np.tanh(_with_one(passages) @ self.code))
        tanh, sigmoid = np.tanh(codes @ self.gate_tanh), _sigmoid(codes @ self.gate_sigmoid)
        owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        raw = (tanh * sigmoid) @ self.attend
        raw = np.exp(raw - np.maximum.reduceat(raw, begins[:-1])[owner])
        attention = raw / np.add.reduceat(raw, begins[:-1])[owner]
        document = np.add.reduceat(attention[:, None] * codes, begins[:-1])
        return {"codes": codes, "tanh": tanh, "sigmoid": sigmoid, "attention": attention, "owner": owner, "document": document,
                "score": _sigmoid(document @ self.out)}

    def gradients(self, passages: np.ndarray, begins: np.ndarray, good: np.ndarray) -> list[np.ndarray]:
        """How the mean log loss changes with each weight."""
        at = self.forward(passages, begins)
        error = (at["score"] - good) / len(good)
        by_document = np.outer(error, self.out)[at["owner"]]
        by_attention = (by_document * (at["codes"] - at["document"][at["owner"]])).sum(axis=1) * at["attention"]
        by_gate = np.outer(by_attention, self.attend)
        by_tanh = by_gate * at["sigmoid"] * (1 - at["tanh"] ** 2)
        by_sigmoid = by_gate * at["tanh"] * at["sigmoid"] * (1 - at["sigmoid"])
        by_code = at["attention"][:, None] * by_document + by_tanh @ self.gate_tanh.T + by_sigmoid @ self.gate_sigmoid.T
        inner = (by_code * (1 - at["codes"] ** 2))[:, :-1]
        return [_with_one(passages).T @ inner, at["codes"].T @ by_tanh, at["codes"].T @ by_sigmoid,
                (at["tanh"] * at["sigmoid"]).T @ by_attention, at["document"].T @ error]


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([rows, np.ones((len(rows), 1), rows.dtype)], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def fit(passages: np.ndarray, begins: np.ndarray, good: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 5e-3,
        decay: float = 1e-4) -> QualityModel:
    """Learn all weights by stochastic gradient descent (Adam) from documents that are good (1) or not (0)."""
    model = QualityModel.start((good.sum() + 1) / (len(good) + 2))
    weights, random, step = model.weights(), np.random.default_rng(2), 0
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for _ in range(epochs if len(good) else 0):
        for chosen in np.array_split(random.permutation(len(good)), -(-len(good) // batch)):
            sizes = np.diff(begins)[chosen]
            inner = np.concatenate([[0], np.cumsum(sizes)])
            rows = np.repeat(begins[chosen] - inner[:-1], sizes) + np.arange(inner[-1])
            step += 1
            for w, mean, square, g in zip(weights, means, squares, model.gradients(passages[rows], inner, good[chosen])):
                g = g + decay * w
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                w -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          max_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from documents with a label 0 or 1 in the table ``labels``, found by ``key``.

    Takes about ``max_documents`` of the labels, chosen by a hash of their key, so the fit costs the same for any corpus, and
    only the chosen documents leave their place. Every passage of these documents counts. Rows without key or label are left
    out, a null text counts as an empty one, and repeated rows count each. Without any row left, every document scores a half.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null and label in (0, 1)").distinct()
    share = min(1.0, max_documents / max(known.count(), 1))
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30)))  # about max_documents rows

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            passages, begins = encode_passages(batch.column(0))
            packed = [passages[a:b].astype(np.float16).tobytes() for a, b in zip(begins, begins[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["passages", "label"])

    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(chosen, "key").select("text", "label")
    found = rows.mapInArrow(encode, "passages binary, label int").toArrow().sort_by([("label", "ascending"), ("passages", "ascending")])
    packed = [np.frombuffer(p, np.float16).reshape(-1, WIDTH) for p in found["passages"].to_pylist()]
    begins = np.cumsum([0, *(len(p) for p in packed)], dtype=np.int64)
    return fit(np.concatenate([np.zeros((0, WIDTH), np.float16), *packed]).astype(np.float32), begins, found["label"].to_numpy().astype(float))


def score_documents(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, how likely each whole text is a good document (0 to 1).

    The text is dropped, and a column named ``score`` is replaced; all other columns and all rows stay. A text that is
    null or has no words is scored as an empty one.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c.lower() not in (text.lower(), "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text to score"):
            score = sent.value.forward(*encode_passages(batch.column(len(kept))))["score"] if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*kept, "score"])

    schema = T.StructType([*(documents.schema[c] for c in kept), T.StructField("score", T.DoubleType())])
    return documents.select(*(documents[c] for c in kept), documents[text].alias("text to score")).mapInArrow(run, schema)
