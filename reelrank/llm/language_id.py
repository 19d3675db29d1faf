"""The language of a text, from which character n-grams it contains.

The kernel of two texts is the share of distinct n-grams of one to three
characters that both contain. Ridge regression on a sample of labelled texts,
one language against the rest, uses the kernel with a few landmark texts only
(the Nystroem method). The kernel is a product of 0-1 rows, so a whole batch of
texts is scored by one product with a matrix of n-grams and languages.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import top_k_per_group
from reelrank.sources.workspace import materialise

LONGEST = 3
# N-grams are told apart by a hash of so many values, so a text of any length is a row of this width.
WIDTH = 1 << 16
UNKNOWN = "und"
BATCH = 64


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the weight of each hashed n-gram for each of them."""

    languages: list[str]
    weights: np.ndarray


def ngram_rows(texts: list[str | None]) -> np.ndarray:
    """A row for each text with 1 where it contains an n-gram of that hash, scaled to length one."""
    rows = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(rows, texts):
        codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
        hashed = np.zeros(len(codes), np.uint32)
        for n in range(LONGEST):
            hashed = hashed[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
            row[(hashed * np.uint32(0x9E3779B1)) >> np.uint32(16)] = 1
    return rows / np.sqrt(rows.sum(1, keepdims=True))


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """``lang, rank, text``: the texts of each language with the smallest hashes, copies counting once.

    Hashes are ranked first, so that only the chosen texts are moved.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter()).select("doc_id", "lang", "text", F.xxhash64("text").alias("hash"))
    distinct = usable.groupBy("lang", "hash").agg(F.min("doc_id").alias("first_id"))
    chosen = materialise(top_k_per_group(distinct, ["lang"], [F.col("hash")], per_language), "language-sample")
    return usable.join(chosen, ["lang", "hash"]).where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("lang", "rank", "text")


def _present(rows: list) -> np.ndarray:
    """The rows of ``ngram_rows`` from the stored places of their ones."""
    present = np.zeros((len(rows), WIDTH), np.float32)
    for row, stored in zip(present, rows):
        places = np.frombuffer(stored.grams, "<u2")
        row[places] = len(places) ** -0.5
    return present


def fit_languages(labelled: DataFrame, per_language: int = 500, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows without a label or a letter are left out.

    ``per_language`` texts of each language train the model, and ``landmarks``
    of all these, as many of each language, are its landmarks. The choice depends on the texts alone, so the
    same table gives the same model. Of each chosen text the driver gets the hashes of
    its n-grams, at most 64 Ki values however long it is.
    """

    def positions(batches):
        for batch in batches:
            batch["grams"] = [np.flatnonzero(ngram_rows([text])[0]).astype("<u2").tobytes() for text in batch["text"]]
            yield batch[["lang", "rank", "grams"]]

    rows = _sample(labelled, per_language).mapInPandas(positions, "lang string, rank int, grams binary").collect()
    rows.sort(key=lambda row: (row.lang, row.rank))
    languages = sorted({row.lang for row in rows})
    if not rows:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32))
    marks = _present([row for row in rows if row.rank <= max(1, landmarks // len(languages))])
    kernel = np.concatenate([_present(rows[k : k + BATCH]) @ marks.T for k in range(0, len(rows), BATCH)]).astype(float)
    column = np.array([languages.index(row.lang) for row in rows])
    target = np.where(column[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # The rows of each language weigh the same together, however many it has.
    weighted = kernel.T / np.bincount(column)[column]
    system = weighted @ kernel + ridge * (marks @ marks.T)
    factors = np.linalg.lstsq(system, weighted @ target, rcond=None)[0]
    return LanguageModel(languages, (marks.T @ factors).astype(np.float32))


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row; ``score`` (0 to 1) is higher the clearer the language is.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if no language was learned. Other columns are ignored, and repeated rows give repeated results.
    """
    if not model.languages:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    languages = np.array(model.languages, object)

    def predict(batches):
        import pandas as pd

        for batch in batches:
            values = [ngram_rows(batch["text"][k : k + BATCH].tolist()) @ model.weights for k in range(0, len(batch), BATCH)]
            values = np.concatenate(values) if values else np.zeros((0, len(languages)))
            score = np.clip((values.max(1) + 1) / 2, 0, 1).astype(float)
            known = batch["known"].to_numpy()
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": np.where(known, languages[values.argmax(1)], UNKNOWN),
                    "score": np.where(known, score, 0.0),
                }
            )

    rows = documents.select("doc_id", "text", has_letter().alias("known"))
    return rows.mapInPandas(predict, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
