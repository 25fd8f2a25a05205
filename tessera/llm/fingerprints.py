"""Document fingerprints by winnowing.

A text is read as a row of words (single characters in scripts written without
spaces).  Every run of ``gram`` words is hashed; of every ``window``
neighbouring hashes the smallest is kept, the rightmost of equal ones.  Two
texts that share a passage of at least ``gram + window - 1`` words therefore
share a kept hash, wherever the passage stands, and its position says where.

All of it is column expressions, one row per document, without a shuffle.

Defined results: a null or blank text has no prints, and two documents without
prints are fully alike.  A text shorter than ``gram`` words has one print, of
all its words.  Equal texts have equal prints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import fresh_names, text_of

#: A word, or one character of a script that puts no spaces between words.
UNIT = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]+"


def winnow(docs: DataFrame, texts: dict[str, str], gram: int = 4, window: int = 5) -> DataFrame:
    """Add the prints of text columns: ``texts`` maps each new column to the text it fingerprints.

    Prints are an array of ``position`` (of the first word, from 0) and
    ``hash``, in order of position.
    """
    out = docs
    for name, text_col in texts.items():
        words, hashes, order = fresh_names(out, "words", "hashes", "order")
        out = out.withColumn(words, F.regexp_extract_all(F.lower(text_of(out, text_col)), F.lit(UNIT), F.lit(0)))

        def gram_hash(word: Column, i: Column) -> Column:
            return F.xxhash64(word, *[F.get(F.col(words), i + j) for j in range(1, gram)])

        n_grams = F.greatest(F.size(words) - (gram - 1), F.lit(1))
        out = out.withColumn(hashes, F.slice(F.transform(F.col(words), gram_hash), F.lit(1), n_grams))

        # One number orders hashes and settles ties: the hash's upper half, then the later position first.
        def ranked(h: Column, i: Column) -> Column:
            return F.shiftleft(F.shiftrightunsigned(h, 32), 31) + (F.lit(2**31 - 1) - i)

        out = out.withColumn(order, F.transform(F.col(hashes), ranked))

        def smallest(x: Column, i: Column) -> Column:
            return F.least(x, *[F.get(F.col(order), i + j) for j in range(1, window)])

        n_windows = F.greatest(F.size(order) - (window - 1), F.lit(1))
        kept = F.array_distinct(F.slice(F.transform(F.col(order), smallest), F.lit(1), n_windows))
        position = lambda x: (F.lit(2**31 - 1) - x.bitwiseAND(F.lit(2**31 - 1))).cast("int")
        prints = F.transform(kept, lambda x: F.struct(position(x).alias("position"), F.get(F.col(hashes), position(x)).alias("hash")))
        out = out.withColumn(name, prints).drop(words, hashes, order)
    return out


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct hashes that two lists of prints have in common, from 0 to 1."""
    left, right = a.getField("hash"), b.getField("hash")
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / union)


def digest(prints: Column) -> Column:
    """A short text that stands for a whole list of prints."""
    return F.sha2(F.to_json(prints), 256)
