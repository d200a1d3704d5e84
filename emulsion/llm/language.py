"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of ones and minus ones.  Three neighbouring letters
are bound into one vector: the first is rotated twice, the second once, and the three are
multiplied.  A text is the sum of its trigrams, a language the sum of its sample texts, and
a text belongs to the language whose vector is nearest by cosine.  Case does not count, and
any run of other characters is one gap.

Languages are learnt from a bounded sample of documents of each.  A null text or one without
a letter has the language ``und`` and score 0, and so has every text when nothing was learnt.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.llm.frames import stratified_sample
from emulsion.session import ship_package

DIMENSIONS = 512
# Trigram vectors a Python worker remembers.
REMEMBERED = 20_000


@lru_cache(None)
def _letters() -> np.ndarray:
    """Each code point as itself if it is a letter, else as 0."""
    codes = np.arange(0x110000, dtype=np.uint32)
    codes[[not chr(c).isalpha() for c in range(0x110000)]] = 0
    return codes


@lru_cache(4096)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code + 71).choice(np.array([-1, 1], np.float32), DIMENSIONS)


class Profiler:
    """Turns texts into vectors and remembers the trigrams it has met."""

    def __init__(self):
        self.rows: dict[int, int] = {}
        self.vectors = np.empty((REMEMBERED, DIMENSIONS), np.float32)

    def _row(self, trigram: int) -> int:
        row = self.rows.get(trigram)
        if row is None:
            row = self.rows[trigram] = len(self.rows)
            a, b, c = (_letter_vector(trigram >> s & 0x1FFFFF) for s in (42, 21, 0))
            self.vectors[row] = np.roll(a, 2) * np.roll(b, 1) * c
        return row

    def profile(self, text: str | None) -> np.ndarray | None:
        """The vector of one text, or ``None`` when it has no letter."""
        codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)]
        if not codes.any():
            return None
        codes = np.concatenate([[0], codes, [0]]).astype(np.int64)
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
        trigrams, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
        out = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(trigrams), REMEMBERED // 2):
            part = trigrams[at: at + REMEMBERED // 2].tolist()
            if len(self.rows) + len(part) > REMEMBERED:
                self.rows.clear()
            rows = list(map(self._row, part))
            out += counts[at: at + REMEMBERED // 2].astype(np.float32) @ self.vectors[rows]
        return out


@lru_cache(1)
def _profiler() -> Profiler:
    return Profiler()


def learn_languages(docs: DataFrame, sample: int = 1000) -> dict[str, np.ndarray]:
    """A unit vector for each value of ``lang``, from about ``sample`` documents of each."""
    ship_package(docs.sparkSession)
    known = docs.where("lang IS NOT NULL").select("doc_id", "lang")
    chosen = stratified_sample(known, "lang", "doc_id", sample).select(F.col("doc_id").alias("chosen")).distinct()
    texts = docs.where("lang IS NOT NULL").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select("lang", "text")

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                vector = _profiler().profile(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64) / np.linalg.norm(vector)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())})

    parts = texts.mapInPandas(bundled, "lang string, vector array<double>").toPandas()
    totals = {lang: np.sum(np.stack(list(part["vector"])), 0) for lang, part in parts.groupby("lang")}
    return {lang: (v / np.linalg.norm(v)).astype(np.float32) for lang, v in sorted(totals.items())}


def identify_languages(docs: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)``: the nearest language of each text and its cosine, not
    below 0.  Of equally near languages the first by name wins."""
    ship_package(docs.sparkSession)
    names = list(languages)
    prototypes = np.stack(list(languages.values())) if languages else None

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            vector = _profiler().profile(text) if names else None
            if vector is None:
                out.append(("und", 0.0))
                continue
            near = prototypes @ vector / max(np.linalg.norm(vector), 1e-9)
            best = int(near.argmax())
            out.append((names[best], float(near[best].clip(0, 1))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.select("doc_id", nearest("text").alias("found")).select("doc_id", "found.*")
