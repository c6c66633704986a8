"""Substring deduplication by words: passages of a fixed length that occur again.

Windows of words are grouped into stretches by their smallest short gram, and
stretches are matched through joins by one hash each (:mod:`.windows`). Where
the stretches of a gram differ, single windows, taken from the source text at
the stretch's coordinates, decide which of them occur again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import Spans, texts, words
from .tables import row_key, saved
from .windows import covered, find_stretches, split_stretches, with_places

#: Words of the short grams that pair up stretches.
GRAM = 11


def repeated_windows(texts_by_row: DataFrame, length: int) -> DataFrame:
    """Spans (row, first, windows) of word windows that occur more than once in (row, text)."""
    found = find_stretches(texts_by_row, lambda text: words(text)[2], length, min(GRAM, length))
    spans, forks = split_stretches(found)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            rows, places = batch.column("row").to_pylist(), batch.column("places").to_pylist()
            for row, text, own in zip(rows, texts(batch.column("text")), places, strict=True):
                hashes = Spans(words(text)[2]).windows(length).view(np.int64)
                for x in own:
                    at = np.arange(x["first"], x["first"] + x["windows"])
                    out.append((np.full(len(at), row), at, np.full(len(at), x["gram"]), hashes[at], np.full(len(at), x["copies"] == 1)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["row", "first", "gram", "window", "alone"]
                )

    places = forks.select("row", "first", "windows", "gram", "copies")
    single = saved(
        with_places(texts_by_row, places).mapInArrow(expand, "row long, first long, gram long, window long, alone boolean"), "windows"
    )
    again = single.groupBy("gram", "window").count().where("count > 1").drop("count")
    hits = single.where("alone").join(again, ["gram", "window"], "left_semi")
    return spans.union(hits.select("row", F.col("first").cast("int"), F.lit(1)))


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35, digest: bool = False) -> DataFrame:
    """Remove every word in a window of ``length`` words that also starts anywhere else.

    Words are runs without white space, compared as they are. Windows are judged
    on the input, also within one text. Returns ``row``, a struct of all columns
    of the input with the remaining text, ``n_words`` and ``n_removed``. White
    space after a removed word goes with it. With ``digest``, ``row`` has the id
    alone and ``kept_sha256`` the SHA-256 of the remaining words joined by one space.

    A null or empty text, or one of fewer than ``length`` words, stays as it is.
    A repeated row is a repeat of its text. Rows may lack an id or share it.
    """
    keyed = docs.select(
        row_key(id_col, text_col).alias("row"),
        F.col(text_col).alias("text"),
        F.struct(*([id_col] if digest else [c for c in docs.columns if c != text_col])).alias("all"),
    )
    texts_by_row = keyed.select("row", "text")
    spans = repeated_windows(texts_by_row, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, whole, places in zip(texts(batch.column("text")), batch.column("text"), batch.column("places").to_pylist(), strict=True):
                if digest:
                    own = text.tobytes().split()
                    gone = covered(places, length, len(own)) if places else None
                    left = own if gone is None else [own[i] for i in np.flatnonzero(~gone).tolist()]
                    kept.append(hashlib.sha256(b" ".join(left)).hexdigest())
                    counts.append(len(own))
                else:
                    starts = words(text)[0]
                    gone = covered(places, length, len(starts)) if places else None
                    counts.append(len(starts))
                    if gone is None:
                        kept.append(whole.as_py())
                    else:
                        stays = np.concatenate(([True], ~gone))
                        kept.append(text[np.repeat(stays, np.diff(starts, prepend=0, append=len(text)))].tobytes().decode())
                removed.append(0 if gone is None else int(gone.sum()))
            columns = [batch.column("all"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["all", "kept", "n_words", "n_removed"])

    kind = keyed.schema["all"].dataType.simpleString()
    done = with_places(keyed, spans, "left").mapInArrow(cut, f"all {kind}, kept string, n_words long, n_removed long")
    if digest:
        return done.select(F.col("all").alias("row"), "n_words", "n_removed", F.col("kept").alias("kept_sha256"))
    row = F.struct(*[(F.col("kept") if c == text_col else F.col("all")[c]).alias(c) for c in docs.columns])
    return done.select(row.alias("row"), "n_words", "n_removed")
