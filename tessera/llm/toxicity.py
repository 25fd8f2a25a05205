"""Toxicity scores from boosted trees over dense text features.

A document is described by a few rates: how densely it uses abusive words and
how near to "you" they stand, its capitals, exclamation marks and disguised
spellings.  Abusive words come from a short list and from a lexicon learnt
from labels, of words and word stems that labelled texts use far more often
when they are toxic.  Boosted trees turn the features into a score, and an
isotonic fit turns that into the share of toxic documents at that score.

The three parts are fitted on different documents, so that none learns from
answers that another has seen, unless there are too few labels to share out.  At most ``max_rows`` labelled documents are
used, chosen by hash; scoring covers every document and whole texts.

Defined results: a null text is an empty one.  Rows with a null label are not
learnt from.  Without both labels to learn from, every score is the share of
toxic labels (0 without labels).  Repeated rows get equal scores.  An empty
table gives an empty result.  Other columns are carried along.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import fresh_names, text_of
from tessera.session import cut_lineage, read_table

#: Words that insult a person in English, German, French and Spanish.
INSULTS = frozenset(
    "asshole bastard bitch clown creep cretin disgusting dumb dumbass filthy fool freak idiot imbecile jerk loser moron "
    "pathetic pig scum stupid trash ugly vermin worthless "
    "abschaum arschloch blödmann depp dreckig drecksau dumm dummkopf hässlich idiotisch schlampe trottel versager widerlich wertlos "
    "abruti connard connasse crétin débile imbécile nul ordure pathétique salaud salope stupide "
    "asqueroso basura cabrón estúpida estúpido gilipollas idiota imbécil inútil patético perdedor".split()
)
#: Words that address a reader in the same languages.
YOU = frozenset("you your yours yourself u ur du dich dir dein deine euch euer ihr tu toi te ton ta tes vous votre vos ti tú usted ustedes vosotros".split())
#: Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

WORD = re.compile(r"[^\W_]+(?:[@$!*][^\W_]+)*")
DISGUISED = re.compile(r"[^\W\d_]+[\d@$!*]+[^\W\d_]")
SHOUTED = re.compile(r"\b[^\W\d_a-zß-öø-ÿ]{3,}\b")
NEAR = 5
STEMS = (4, 5, 6)


class Lexicon(dict):
    """Remembers for each word seen whether it counts as abusive."""

    def __init__(self, words: frozenset[str], stems: frozenset[str], most: int = 500_000):
        super().__init__()
        self.words, self.stems, self.most = words, stems, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        plain = word.translate(DISGUISES) if not word.isalpha() else word
        if plain in INSULTS or plain.replace("*", "") in INSULTS:
            found = 2
        else:
            found = int(plain in self.words or any(plain[:n] in self.stems for n in STEMS if len(plain) >= n))
        self[word] = found
        return found


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """The dense features of one whole text."""
    words = WORD.findall(text.lower())
    n, chars = max(1, len(words)), max(1, len(text))
    marks = [lexicon[w] for w in words]
    hits = [i for i, m in enumerate(marks) if m]
    listed = sum(m == 2 for m in marks)
    aimed = sum(not YOU.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    capitals = len(SHOUTED.findall(text))
    loud = text.count("!") + text.count("?")
    return [
        len(hits) / n,
        float(min(len(hits), 50)),
        listed / n,
        float(min(listed, 50)),
        aimed / n,
        capitals / n,
        loud / chars,
        (text.count("!!") + text.count("?!")) / chars,
        len(DISGUISED.findall(text)) / n,
    ]


def learn_lexicon(rows: DataFrame, most: int, odds: float = 8.0, evidence: float = 22.0) -> tuple[frozenset[str], frozenset[str]]:
    """Words and stems at least ``odds`` times as common in toxic texts, the ``most`` telling ones at most.

    ``rows`` has ``text`` and ``label``.  ``evidence`` is the least number of
    toxic texts times the log of those odds; below it, a rare word can be in
    toxic texts only by chance.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    stem = lambda n: F.transform(F.filter(F.col("words"), lambda w: F.char_length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))
    terms = F.array_distinct(F.concat(F.col("words"), *map(stem, STEMS)))
    n1, n = rows.agg(F.sum("label"), F.count("label")).first()
    toxic = F.sum("label")
    ratio = (toxic + 0.5) / (F.count("label") - toxic + 0.5) * ((n - n1 + 1) / (n1 + 1))
    counted = rows.select("label", words.alias("words")).select("label", F.explode(terms).alias("term")).groupBy("term")
    best = (
        counted.agg(toxic.alias("toxic"), ratio.alias("ratio"))
        .withColumn("evidence", F.log("ratio") * F.col("toxic"))
        .where((F.col("ratio") >= odds) & (F.col("evidence") >= evidence))
        .orderBy(F.desc("evidence"), "term")
        .limit(most)
    )
    found = [r.term for r in best.select("term").collect()]
    return frozenset(t for t in found if t[-1] != "*"), frozenset(t[:-1] for t in found if t[-1] == "*")


@dataclass
class ToxicityModel:
    """What scoring needs: the lexicon, the trees and their calibration, or a constant score."""

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0

    def features(self) -> Callable[[Column], Column]:
        words, stems = self.words, self.stems

        @F.pandas_udf("array<double>")
        def dense(texts: pd.Series) -> pd.Series:
            lexicon = Lexicon(words, stems)
            return texts.map(lambda t: text_features(t, lexicon))

        return dense

    def score(self, docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, str]:
        """``docs`` with one more column, the score from 0 to 1, and that column's name."""
        score, vector, raw, side, guess = fresh_names(docs, "score", "vector", "raw", "sides", "guess")
        own = [F.col(f"`{c}`") for c in docs.columns]
        if self.trees is None:
            return docs.withColumn(score, F.lit(self.constant)), score
        out = docs.withColumn(vector, array_to_vector(self.features()(text_of(docs, text_col))))
        trees = self.trees.copy().setFeaturesCol(vector).setRawPredictionCol("").setProbabilityCol(side).setPredictionCol(guess)
        out = trees.transform(out).withColumn(raw, vector_to_array(F.col(side))[1])
        out = self.calibration.copy().setFeaturesCol(raw).setPredictionCol(score).transform(out)
        return out.select(*own, F.least(F.greatest(F.col(score), F.lit(0.0)), F.lit(1.0)).alias(score)), score


def fit_toxicity(labelled: DataFrame, max_rows: int = 20_000, max_terms: int = 2_000, seed: int = 3) -> ToxicityModel:
    """Fit a model on ``labelled`` (``text``, ``label`` 0 or 1), on ``max_rows`` of its rows at most or so."""
    rows = labelled.where("label IN (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label"))
    roll = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    share = min(1.0, max_rows / max(1, rows.count()))
    rows = cut_lineage(rows.withColumn("roll", roll / share).where("roll < 1"))
    counts = {(r.part, r.label): r.n for r in rows.groupBy(F.floor(F.col("roll") * 10).alias("part"), "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic = sum(n for (_, label), n in counts.items() if label)
    if toxic in (0, sum(counts.values())):
        return ToxicityModel(constant=toxic / max(1, sum(counts.values())))
    enough = lambda parts: min(sum(counts.get((p, label), 0) for p in parts) for label in (0.0, 1.0)) >= 10
    # Too few labels to share out: all parts are fitted on all of them.
    for_words, for_trees, for_shares = ("roll < 0.5", "roll >= 0.5 AND roll < 0.8", "roll >= 0.8") if enough(range(5)) and enough(range(5, 8)) and enough(range(8, 10)) else ["true"] * 3
    words, stems = learn_lexicon(rows.where(for_words), max_terms)
    model = ToxicityModel(words, stems)
    dense = cut_lineage(rows.select("roll", "label", model.features()("text").alias("dense")))
    dense = dense.select("roll", "label", array_to_vector("dense").alias("features"))
    model.trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=seed).fit(dense.where(for_trees))
    scored = model.trees.transform(dense.where(for_shares)).select("label", vector_to_array("probability")[1].alias("features"))
    model.calibration = IsotonicRegression().fit(scored)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a third of them, by a checksum of the identifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_from_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the documents that have a ``toxic`` label and are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return fit_toxicity(docs.select("doc_id", "text").join(known, "doc_id").select("text", "label"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score at least ``threshold``, columns unchanged."""
    scored, score = fit_from_tables(docs, labels).score(docs)
    return scored.where(F.col(score) < threshold).drop(score)


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity score, and whether it is at least ``threshold``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored, score = fit_from_tables(docs, read_table(spark, tables_dir, "labels")).score(docs)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= threshold).cast("int").alias("predicted"),
    )
