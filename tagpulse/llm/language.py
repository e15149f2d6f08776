"""Language of a text by how well each language's own text compresses it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import arrow_column

#: Texts are compressed in pieces of this many bytes, so that a long text can't serve as its own dictionary.
PIECE_BYTES = 4096
LEVEL = 5
RESULT = "struct<lang:string,score:double,accepted:boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content dictionary per language and the least margin of an accepted decision."""

    dictionaries: dict[str, bytes]
    margin: float = 0.01

    def predict(self, text: Column) -> Column:
        """A struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for ``text``.

        The language whose dictionary gives the smallest output wins. ``score``
        is its share against the runner-up: 0.5 for a tie, near 1 where the
        runner-up needs far more bytes. A decision is rejected (``accepted`` is
        false) when the runner-up's output is less than ``margin`` larger.
        Texts without a letter, empty and null texts are ``und``, as are all
        texts if no language was learned.
        """
        names, raw, margin = sorted(self.dictionaries), self.dictionaries, self.margin

        @arrow_column(RESULT)
        def language(texts: pa.Array) -> pa.Array:
            coders = []
            for name in names:
                words = zstandard.ZstdCompressionDict(raw[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=LEVEL)
                coders.append(zstandard.ZstdCompressor(dict_data=words, write_checksum=False, write_content_size=False,
                                                       write_dict_id=False))
            out = []
            for text in texts.to_pylist():
                if not names or text is None or not any(map(str.isalpha, text)):
                    out.append({"lang": "und", "score": 0.0, "accepted": False})
                    continue
                data = text.lower().encode()
                pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in coders])
                order = np.argsort(sizes, kind="stable")
                gap = 1.0 if len(names) == 1 else float(sizes[order[1]] / sizes[order[0]] - 1)
                out.append({"lang": names[order[0]], "score": 1 - 0.5 * float(np.exp(-20 * gap)), "accepted": gap >= margin})
            return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))
        return language(text)


def train(docs: DataFrame, texts_per_language: int = 256, dictionary_bytes: int = 110_000, text: str = "text",
          lang: str = "lang", key: str = "doc_id", seed: int = 42) -> LanguageModel:
    """Build a dictionary per language from the labelled rows of ``docs``.

    Each language gives ``texts_per_language`` texts at most, chosen by a
    seeded hash, and each text an equal part of the ``dictionary_bytes``. So
    the model's size depends on the number of languages only. Rows with a null
    language or text are left out.
    """
    part = dictionary_bytes // texts_per_language
    # the pieces start past the opening, where texts often repeat a headline
    begin = F.greatest(F.lit(1), F.floor((F.length("text") - part) / 2)).cast("int")
    rows = docs.select(docs[lang].alias("lang"), docs[text].alias("text"),
                       F.xxhash64(F.lit(seed), docs[key], docs[text]).alias("draw")).where("lang is not null and text is not null")
    narrow = rows.select("lang", "draw", F.substring("text", begin, F.lit(part)).alias("text"))
    chosen = (narrow.withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
                    .where(F.col("at") <= texts_per_language).orderBy("lang", "at"))
    parts: dict[str, list[str]] = {}
    for row in chosen.select("lang", "text").collect():
        parts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel({name: "\n".join(found).lower().encode() for name, found in parts.items() if any(found)})
