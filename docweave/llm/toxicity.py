"""Toxic spans and document scores from a conditional random field over words.

Labels exist for whole documents only.  Words and word beginnings that occur
in toxic documents far more often than chance allows mark the toxic tokens of
these documents; a linear-chain model learns from tokens labelled so.  Its
marginal probabilities give the offending spans, and the highest of them,
calibrated on the labelled documents, gives the score of a document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.common import keep_rows, read_table, slices
from docweave.llm.crf import Chain
from docweave.llm.language import held_out

#: A document is toxic from this score on.
THRESHOLD = 0.7
#: Labelled documents learned from, toxic and other; a bound on the training sample only.
SAMPLE_TOXIC, SAMPLE_OTHER = 1_500, 2_500
#: Other and toxic documents that the chain itself is fitted to, and its passes over them.
FITTED, PASSES = (1_200, 400), 40
#: Word beginnings used as features, besides the whole word, and size of the weight table.
PREFIXES = (3, 4, 5, 6)
WEIGHTS = 1 << 18
#: Words remembered per batch reader.
CACHED_WORDS = 150_000
NOT_LETTERS = re.compile(r"[\W\d_]+")
RESULT = "doc_id long, score double, spans array<struct<start:int,end:int,probability:double>>"


def words_of(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of all texts (lower case, letters only), each token's word, and each text's token count."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    words = [NOT_LETTERS.sub("", w) for w in coded.dictionary.to_pylist()]
    return words, coded.indices.to_numpy().astype(np.int64), np.diff(split.offsets.to_numpy())


def starts(counts: np.ndarray) -> np.ndarray:
    """Marks the first token of each text among all tokens."""
    first = np.zeros(int(counts.sum()), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    return first


def features(word: str) -> list[int]:
    """Rows of the weight table: the whole word and its beginnings; 0 for those it is too short for."""
    ends = [zlib.crc32(f"{n}{word[:n]}".encode()) % (WEIGHTS - 1) + 1 if len(word) >= n else 0 for n in PREFIXES]
    return [zlib.crc32(word.encode()) % (WEIGHTS - 1) + 1 if word else 0, *ends]


@dataclass
class ToxicityModel:
    """Feature weights (row 0 is the common part of every token), the chain and the calibration."""

    weights: np.ndarray
    chain: Chain
    slope: float = 1.0
    offset: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)
    heads: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        score = self.known.get(word)
        if score is None:
            head = word[: PREFIXES[-1]]
            shared = self.heads.get(head)
            if shared is None:
                shared = float(self.weights[0] + sum(self.weights[f] for f in features(head)[1:] if f))
                if len(self.heads) < CACHED_WORDS:
                    self.heads[head] = shared
            score = shared + float(self.weights[zlib.crc32(word.encode()) % (WEIGHTS - 1) + 1]) if word else shared
            if len(self.known) < CACHED_WORDS:
                self.known[word] = score
        return score

    def token_marginals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each token is toxic, and each text's number of tokens."""
        words, tokens, counts = words_of(texts)
        scores = np.array([self.word_score(w) for w in words] or [0.0])[tokens]
        return self.chain.marginals(scores, starts(counts)), counts

    def calibrated(self, top: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * _log_odds(top) + self.offset)))


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-7, 1 - 1e-7)
    return np.log(p / (1 - p))


def _highest(marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Highest marginal of each text; 0 for texts without tokens."""
    top, some = np.zeros(len(counts)), counts > 0
    if some.any():
        top[some] = np.maximum.reduceat(marginals, (np.cumsum(counts) - counts)[some])
    return top


def telling_words(words: list[str], tokens: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Marks the words that give a toxic document away, by themselves or by their beginning.

    A word or beginning counts if most documents with it are toxic and that is
    not chance: the large-deviation bound on its toxic share, times the number
    of candidates of its length, is under 0.1.
    """
    # Each word once per document.
    once = np.unique(tokens * len(counts) + np.repeat(np.arange(len(counts)), counts))
    word_of, document = once // len(counts), once % len(counts)
    base, marked = min(max(float(toxic.mean()), 1e-3), 0.5), np.zeros(len(words), bool)
    for n in (None, *PREFIXES):
        names: dict[str, int] = {}
        group = np.array([names.setdefault(w[:n], len(names)) if len(w) >= (n or 1) else -1 for w in words])
        of_word = group[word_of]
        pairs = np.unique(of_word[of_word >= 0] * len(counts) + document[of_word >= 0])
        held = np.bincount(pairs // len(counts), minlength=len(names))
        bad = np.bincount(pairs // len(counts), weights=toxic[pairs % len(counts)], minlength=len(names))
        share = np.clip(bad / np.maximum(held, 1), 1e-9, 1 - 1e-9)
        surprise = held * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
        telling = (share > 0.9) & (surprise > np.log(10 * max(1, len(names))))
        marked |= np.where(group >= 0, np.append(telling, False)[group], False)
    return marked


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Learn token labels, the chain and the calibration from labelled texts."""
    words, tokens, counts = words_of(texts)
    marked = telling_words(words, tokens, counts, toxic)
    kept = np.zeros(len(toxic), bool)
    for kind in (0, 1):
        kept[np.flatnonzero(toxic == kind)[: FITTED[kind]]] = True
    inside = np.repeat(kept, counts)
    used, tokens_fit = np.unique(tokens[inside], return_inverse=True)
    labels = (marked[tokens] & np.repeat(toxic == 1, counts))[inside].astype(float)
    rows = np.array([features(words[i]) for i in used] or np.zeros((0, 1 + len(PREFIXES)))).astype(int)
    first = starts(counts[kept])
    model = ToxicityModel(np.zeros(WEIGHTS), Chain(np.zeros((2, 2)), 0.0))
    model.weights[0] = -4.0
    squares, pair_squares, start_squares = np.full(WEIGHTS, 1e-2), np.full((2, 2), 1e-2), 1e-2
    for _ in range(PASSES if labels.any() else 0):
        scores = np.where(rows > 0, model.weights[rows], 0).sum(1) + model.weights[0]
        by_token, by_pair, by_start = model.chain.gradient(scores[tokens_fit], first, labels)
        by_word = np.bincount(tokens_fit, weights=by_token, minlength=len(used))
        step = np.bincount(rows.ravel(), weights=np.repeat(by_word, rows.shape[1]), minlength=WEIGHTS)
        step[0] = by_token.sum()
        step[1:] -= 0.02 * model.weights[1:]
        squares += step**2
        pair_squares += by_pair**2
        start_squares += by_start**2
        model.weights += 0.7 * step / np.sqrt(squares)
        model.chain.pairs += 0.3 * by_pair / np.sqrt(pair_squares)
        model.chain.start += 0.3 * by_start / np.sqrt(start_squares)
    parts = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 1 << 20)
    top = _log_odds(np.concatenate([np.zeros(0), *(_highest(*model.token_marginals(p.column("text"))) for p in parts)]))
    design, at = np.column_stack([top, np.ones(len(top))]), np.array([0.5, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag([1e-2, 1e-2])
        at += np.linalg.solve(hessian, design.T @ (toxic - p) - 1e-2 * at)
    model.slope, model.offset = max(0.0, float(at[0])), float(at[1])
    model.known, model.heads = {}, {}
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from the documents that ``labels`` (``doc_id``, ``toxic``) marks.

    Null texts and labels are left out.  Without any labelled text, every
    document gets the same low score.  At most about ``SAMPLE_TOXIC`` toxic
    and ``SAMPLE_OTHER`` other documents, chosen by a hash of their id, reach
    the driver.
    """
    marks = labels.where("toxic is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bound = F.when(F.col("toxic") == 1, int(1e6 * SAMPLE_TOXIC / max(1, sizes.get(1, 0)))).otherwise(
        int(1e6 * SAMPLE_OTHER / max(1, sizes.get(0, 0))))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < bound)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    if not rows.num_rows:
        blank = ToxicityModel(np.zeros(WEIGHTS), Chain(np.zeros((2, 2)), 0.0))
        blank.weights[0] = -4.0
        return blank
    return fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy())


def _spans(text: str, marginals: np.ndarray) -> list[dict]:
    """Runs of tokens that are more likely toxic than not, by character offsets."""
    found: list[dict] = []
    hot, previous = set(np.flatnonzero(marginals > 0.5).tolist()), -2
    for i, m in enumerate(re.finditer(r"[^ \t-\r]+", text)):
        if i in hot:
            if previous == i - 1:
                found[-1]["end"] = m.end()
                found[-1]["probability"] = max(found[-1]["probability"], float(marginals[i]))
            else:
                found.append({"start": m.start(), "end": m.end(), "probability": float(marginals[i])})
            previous = i
    return found


def _score(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityModel = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
            marginals, counts = model.token_marginals(texts)
            top, ends, spans = _highest(marginals, counts), np.cumsum(counts), [[] for _ in range(len(texts))]
            for i in np.flatnonzero(top > 0.5):
                own = marginals[ends[i] - counts[i] : ends[i]]
                filled = np.array([bool(w) for w in split[i].as_py()])
                spans[i] = _spans(texts[i].as_py(), own[filled])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.calibrated(top)), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return rows


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and ``spans`` of offending characters.

    Null and empty texts get the lowest score and no spans.  Only ``doc_id``
    and ``text`` are read; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(shared), RESULT)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns; the model is learned from ``labels``."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels))

    def judge():
        return lambda texts: shared.value.calibrated(_highest(*shared.value.token_marginals(texts))) < threshold

    return keep_rows(docs, judge)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = learn_toxicity(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"), 3, 1)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
