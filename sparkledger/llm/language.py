"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams; a
linear softmax over that average names the language.  The model is trained by
stochastic gradient descent on a bounded sample of labelled documents, whole
texts and short extracts, and its scores are calibrated on documents kept out
of training.  Applied to a text, embedding and softmax fold into one table of
n-gram scores, so memory and time per byte are constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
BLOCK = 1 << 19
UNKNOWN = "und"

# Letters A-Z in lower case, other ASCII characters as spaces, the rest as it is.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` holds a row of language scores per n-gram bucket."""

    languages: list[str]
    scores: np.ndarray
    sharpness: float


def subword_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of the 2-, 3- and 4-byte subwords of a text, block by block."""
    for start in range(0, len(text), BLOCK):
        # Blocks overlap by three bytes, so each subword is met once.
        block = text[max(0, start - 3) : start + BLOCK].translate(_FOLDED)
        letters = np.frombuffer(b" " + block + b" " if len(text) <= BLOCK else block, np.uint8).astype(np.uint32)
        grams = letters
        for n in (2, 3, 4):
            grams = grams[:-1] * np.uint32(0x01000193) + letters[n - 1 :]
            if not len(grams):
                break
            yield (grams * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(16)


def subword_shares(text: Column) -> Column:
    """The buckets of a text with their shares; at most ``BUCKETS`` of each."""

    @F.pandas_udf("struct<buckets:array<int>,shares:array<float>>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                counts = np.zeros(BUCKETS, np.int64)
                for buckets in subword_buckets(text or b""):
                    counts += np.bincount(buckets, minlength=BUCKETS)
                used = np.flatnonzero(counts)
                rows.append((used.astype("int32"), (counts[used] / max(1, counts.sum())).astype("float32")))
            yield pd.DataFrame(rows, columns=["buckets", "shares"])

    return of(text.cast("binary"))


def _training_rows(labelled: DataFrame, per_language: int) -> pd.DataFrame:
    """About ``per_language`` documents of each language, whole and as a short extract."""
    known = labelled.where("lang IS NOT NULL").where(has_letter(F.col("text")))
    sizes = known.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    drawn = known.join(F.broadcast(sizes), "lang").where(draw * F.col("count") < per_language)
    place = F.pmod(F.xxhash64("doc_id", F.lit("extract")), F.length("text")).cast("int")
    texts = F.array("text", F.substring("text", place, F.lit(60)))
    examples = drawn.select(
        "lang", (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0).alias("held"),
        F.explode(texts).alias("text"),
    )
    features = subword_shares(F.col("text")).alias("x")
    return examples.select("lang", "held", features).select("lang", "held", "x.*").toPandas()


def train_language_model(
    labelled: DataFrame, per_language: int = 300, size: int = 16, epochs: int = 6, rate: float = 20.0
) -> LanguageModel:
    """Fits the model on ``text`` and ``lang`` of labelled documents.

    ``per_language`` bounds the sample; its features, not its texts, come to
    the driver.  Rows without a language or a letter teach nothing; without
    any usable row the model knows no language.
    """
    rows = _training_rows(labelled, per_language)
    rows = rows[rows["buckets"].map(len) > 0]
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 1.0)
    target = rows["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    held = rows["held"].to_numpy()
    rng = np.random.default_rng(1)
    embedding = rng.normal(0, 0.1, (BUCKETS, size))
    output = rng.normal(0, 0.1, (size, len(languages)))
    features = [(np.asarray(b), np.asarray(s)) for b, s in zip(rows["buckets"], rows["shares"])]
    learn = np.flatnonzero(~held) if (~held).any() else np.arange(len(rows))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(learn):
            buckets, shares = features[k]
            mean = shares @ embedding[buckets]
            error = softmax(mean @ output)
            error[target[k]] -= 1
            pull = output @ error
            output -= step * 0.05 * np.outer(mean, error)
            embedding[buckets] -= step * shares[:, None] * pull
    scores = (embedding @ output).astype(np.float32)
    check = np.flatnonzero(held) if held.any() else learn
    raw = np.stack([features[k][1] @ scores[features[k][0]] for k in check])
    return LanguageModel(languages, scores, _sharpness(raw, target[check]))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _sharpness(raw: np.ndarray, target: np.ndarray) -> float:
    """The factor on raw scores under which held-out languages are likeliest."""
    choices = np.geomspace(0.1, 10, 41)
    loss = [-np.log(softmax(raw * c)[np.arange(len(target)), target] + 1e-9).mean() for c in choices]
    return float(choices[int(np.argmin(loss))])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel, reject_below: float = 0.35) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``.

    ``lang_pred`` is the likeliest language and ``score`` its calibrated
    probability.  A text that is null or has no letter gets ``und`` and 0.
    ``rejected`` marks those, and texts for which no language reaches
    ``reject_below``.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<language:string,score:double>")
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in texts:
            rows = []
            for text in batch:
                total, count = np.zeros(len(m.languages)), 0
                for buckets in subword_buckets(text or b""):
                    total += m.scores[buckets].sum(axis=0, dtype=np.float64)
                    count += len(buckets)
                if not count or not m.languages:
                    rows.append((UNKNOWN, 0.0))
                    continue
                chances = softmax(total / count * m.sharpness)
                best = int(chances.argmax())
                rows.append((m.languages[best], float(chances[best])))
            yield pd.DataFrame(rows, columns=["language", "score"])

    # A filter on the result would otherwise judge every text a second time.
    judged = judged.asNondeterministic()
    known = has_letter(F.col("text"))
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    marked = docs.select(*kept, judged(F.col("text").cast("binary")).alias("__judged"))
    return marked.select(
        *kept,
        F.when(known, F.col("__judged.language")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("__judged.score")).otherwise(0.0).alias("score"),
    ).withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < reject_below))
