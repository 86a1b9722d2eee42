"""Text quality from compression with two dictionaries.

One zstandard dictionary is built from good and one from bad labelled text.  A
text resembles the class whose dictionary compresses it better: the difference
of the two compressed sizes per byte of text is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import fit_logistic, labelled_texts, logistic

LEVEL = 3
#: A text is compressed in pieces of this size, each helped by the dictionary anew: a long text
#: would soon serve as its own dictionary, and both sizes would become equal.
PIECE_BYTES = 2048


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    fit: tuple[float, float, float, float]

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """(size with the bad - size with the good dictionary) / bytes, per text."""
        sizes = [self._compressor(d) for d in (self.bad, self.good)]
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = (text or "").encode("utf-8", "replace")
            pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
            bad, good = (sum(len(c.compress(p)) for p in pieces) for c in sizes)
            out[i] = (bad - good) / (len(data) + 1)
        return out

    @staticmethod
    def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        made = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=made, write_content_size=False,
                                        write_checksum=False, write_dict_id=False)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples' own bytes where there are too few to train on."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000,
                class_bytes: int = 24_000_000, dictionary_bytes: int = 112_640) -> QualityModel:
    """Fit on up to ``per_class`` labelled documents of each class (see ``labelled_texts``).

    Of every three sampled documents two build the dictionaries and one, unseen
    by them, the calibration.  Both classes weigh alike, however rare one is among the labels.
    """
    rows = labelled_texts(docs, labels, label, per_class, class_bytes)
    texts, y = rows["text"].to_pylist(), rows["label"].to_numpy().astype(float)
    held = np.arange(len(y)) % 3 == 2
    parts = [[t.encode("utf-8", "replace") for t, v, h in zip(texts, y, held) if v == c and not h] for c in (1, 0)]
    model = QualityModel(_dictionary(parts[0], dictionary_bytes), _dictionary(parts[1], dictionary_bytes), (0, 1, 0, 0))
    unseen = [t for t, h in zip(texts, held) if h]
    model.fit = fit_logistic(model.differences(unseen), y[held])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row: the probability that the whole text is good.

    NULL counts as an empty text, which gets the score of zero evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = logistic(shared.value.differences(batch.column(1).to_pylist()), shared.value.fit)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")
