"""Judge documents by their own text and by the site they come from.

A classifier, fitted on a bounded sample of labelled documents, gives each document's own
evidence.  Evidence is then averaged by host and by path, and each average is shrunk: a
host's towards the global mean, a path's towards its host's, the more so the fewer documents
it has.  How strongly, the spread between sites itself tells (empirical Bayes).  The path's
posterior is the prior odds to which a document's evidence is added.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm.tables import arrow_types, batch_of, send_few_texts
from holdwise.operators.staging import stage

# The sample is bounded, so a few partitions hold it, and each training step stays short.
TRAINING_PARTITIONS = 8

# Inflected and compound forms share their beginning, which counts as a term of its own.
STEM_LENGTHS = range(3, 8)
SHAPES = 5
TEXTS_AT_ONCE = 50

_WORD = re.compile(r"[^\W_]+")
_PLAIN = re.compile(r"[\w\s.,]+")


@dataclass(frozen=True)
class Training:
    """``most_labelled`` bounds the sample that the classifier is fitted on, ``most_words`` its terms.

    ``penalty`` weighs the absolute coefficients, so that only telling terms get one.  A term
    enters the model scaled by its log odds ratio, so the most telling are penalised least.
    """

    most_labelled: int = 20_000
    most_words: int = 1_000
    least_documents: int = 5
    steps: int = 60
    penalty: float = 3e-4


def described(text: str) -> tuple[set[str], list[float]]:
    """A text's terms (words and their beginnings) and its shape.

    The shape is the shares of symbols, capitals, different and repeated words, and the length.
    """
    words = _WORD.findall(text.lower())
    different = set(words)
    letters, count = len(text) + 1.0, len(words) or 1
    return different | {word[:k] + "-" for word in different for k in STEM_LENGTHS if len(word) > k}, [
        len(_PLAIN.sub("", text)) / letters,
        sum(map(str.isupper, text)) / letters,
        len(different) / count,
        sum(map(eq, words, words[1:])) / count,
        math.log(letters),
    ]


@dataclass(frozen=True)
class Classifier:
    """For each label an intercept and the weights of a text's shape; ``words`` has each telling word's weights."""

    intercepts: list[float]
    shapes: list[list[float]]
    words: dict[str, list[float]]

    def score(self, text: str) -> list[float]:
        """The probability of each label."""
        terms, shape = described(text)
        sums = [i + sum(w * x for w, x in zip(weights, shape)) for i, weights in zip(self.intercepts, self.shapes)]
        for word in self.words.keys() & terms:
            sums = [s + w for s, w in zip(sums, self.words[word])]
        return [1 / (1 + math.exp(-max(-500.0, min(500.0, s)))) for s in sums]


def fit(docs: DataFrame, labels: DataFrame, names: tuple[str, ...], setup: Training = Training()) -> Classifier | None:
    """Fit one model per label column of ``labels`` (id, 0/1 columns); None without labels.

    ``docs`` has ``id`` and ``text``.  The sample is drawn by a hash of the id, and being
    bounded it is sent to the documents, whose texts then needn't move.
    """
    schema = "words array<string>, shape array<double>, " + ", ".join(f"{n} double" for n in names)
    types = arrow_types(docs.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A text's terms take far more room than the text, so only a few texts are held as terms at once.
        for part in (batch.slice(k, TEXTS_AT_ONCE) for batch in batches for k in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            texts, *given = (c.to_pylist() for c in part.columns)
            words, shapes = zip(*map(described, texts))
            yield batch_of({"words": list(map(sorted, words)), "shape": shapes, **dict(zip(names, given))}, types)

    known = labels.where("id is not null").where(" and ".join(f"{n} in (0, 1)" for n in names)).dropDuplicates(["id"])
    sample = known.select("id", *names).orderBy(F.xxhash64("id"), "id").limit(setup.most_labelled)
    found = docs.join(F.broadcast(sample), "id").select("text", *[F.col(n).cast("double") for n in names])
    rows = stage(found.mapInArrow(run, schema), "labelled").coalesce(TRAINING_PARTITIONS)
    spreads = rows.agg(*[F.stddev_pop(F.get("shape", F.lit(k))) for k in range(SHAPES)]).first()
    if spreads[0] is None:
        return None
    terms, ratios = telling_terms(rows, names, setup)
    counter = CountVectorizerModel.from_vocabulary(terms or ["the"], "words", "counts").setBinary(True)
    counted = counter.transform(rows).withColumn("shape", array_to_vector("shape"))
    counted = VectorAssembler(inputCols=["shape", "counts"], outputCol="plain").transform(counted).select("plain", *names)
    intercepts, weights = [], []
    for name in names:
        scales = [1 / s if s else 0.0 for s in spreads] + (ratios[name] or [0.0])
        train = ElementwiseProduct(scalingVec=scales, inputCol="plain", outputCol="features").transform(counted)
        head = LogisticRegression(
            labelCol=name, maxIter=setup.steps, regParam=setup.penalty, elasticNetParam=1.0, standardization=False
        ).fit(train)
        intercepts.append(head.intercept)
        weights.append([float(w * s) for w, s in zip(head.coefficients.toArray(), scales)])
    words = {term: list(own) for term, *own in zip(terms, *[w[SHAPES:] for w in weights]) if any(own)}
    return Classifier(intercepts, [w[:SHAPES] for w in weights], words)


def telling_terms(rows: DataFrame, names: tuple[str, ...], setup: Training) -> tuple[list[str], dict[str, list[float]]]:
    """The terms that tell most about any label, and for each label their log odds ratios.

    A ratio compares how often documents with and without the label have the term.  Terms
    are ranked by it against its standard error.
    """
    totals = rows.agg(F.count(F.lit(1)).alias("all"), *[F.sum(n).alias(n) for n in names]).first()
    found = rows.select(F.explode("words").alias("term"), *names).groupBy("term")
    found = found.agg(F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in names]).where(F.col("n") >= setup.least_documents)
    strengths = []
    for name in names:
        having, lacking = F.col(name) + 0.5, F.col("n") - F.col(name) + 0.5
        ratio = F.log(having / (totals[name] + 1)) - F.log(lacking / (totals["all"] - totals[name] + 1))
        found = found.withColumn(f"{name}_ratio", ratio)
        strengths.append(F.abs(F.col(f"{name}_ratio")) / F.sqrt(1 / having + 1 / lacking))
    best = found.orderBy(F.greatest(*strengths).desc(), "term").limit(setup.most_words).collect()
    return [b["term"] for b in best], {n: [b[f"{n}_ratio"] for b in best] for n in names}


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), p))
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, priors: dict[str, str]) -> DataFrame:
    """For each name in ``priors`` add ``<name>_site``: the group's mean, shrunk towards the column it maps to.

    ``groups`` has the count ``n`` and the sums ``<name>_sum`` and ``<name>_squares``.  The
    weight of the prior, in documents, is the variance inside groups over that between them.
    """
    n = F.col("n")
    sums = [F.sum("n").alias("all"), F.count(F.lit(1)).alias("groups"), F.sum(n * n).alias("n2")]
    for name, prior in priors.items():
        mean = F.col(f"{name}_sum") / n
        sums.append(F.sum(F.col(f"{name}_squares") - n * mean * mean).alias(f"{name}_inside"))
        sums.append(F.sum(n * (mean - F.col(prior)) * (mean - F.col(prior))).alias(f"{name}_between"))
    weights, values = [], {}
    for name, prior in priors.items():
        noise = F.col(f"{name}_inside") / F.greatest(F.col("all") - F.col("groups"), F.lit(1))
        spread = F.col(f"{name}_between") - (F.col("groups") - 1) * noise
        spread = spread / F.greatest(F.col("all") - F.col("n2") / F.col("all"), F.lit(1.0))
        weights.append((noise / F.greatest(spread, F.lit(1e-9))).alias(f"{name}_weight"))
        weight = F.col(f"{name}_weight")
        values[f"{name}_site"] = (F.col(f"{name}_sum") + weight * F.col(prior)) / (n + weight)
    return groups.crossJoin(F.broadcast(groups.agg(*sums).select(*weights))).withColumns(values)


def site_posteriors(scored: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """(host, path, <name>_site, <name>_all) from the evidence of all documents."""
    sums = [F.count(F.lit(1)).alias("n")]
    for name in names:
        sums += [F.sum(name).alias(f"{name}_sum"), F.sum(F.col(name) * F.col(name)).alias(f"{name}_squares")]
    paths = stage(scored.groupBy("host", "path").agg(*sums), "paths")
    measures = ["n", *[f"{n}_{m}" for n in names for m in ("sum", "squares")]]
    whole = paths.agg(*[(F.sum(f"{n}_sum") / F.sum("n")).alias(f"{n}_all") for n in names])
    hosts = paths.groupBy("host").agg(*[F.sum(m).alias(m) for m in measures]).crossJoin(F.broadcast(whole))
    hosts = _shrunk(hosts, {n: f"{n}_all" for n in names})
    hosts = hosts.select("host", *[f"{n}_all" for n in names], *[F.col(f"{n}_site").alias(f"{n}_host") for n in names])
    paths = _shrunk(paths.join(stage(hosts, "hosts"), "host"), {n: f"{n}_host" for n in names})
    return stage(paths.select("host", "path", *[f"{n}_{m}" for n in names for m in ("site", "all")]), "sites")


def judge(
    docs: DataFrame, labels: DataFrame, setup: Training = Training(), id_col: str = "doc_id",
    text_col: str = "text", host_col: str = "source", path_col: str = "lang", carry: tuple[str, ...] = ("*",),
) -> DataFrame:
    """``docs`` as the struct ``row``, with ``quality`` and ``toxic`` posteriors and ``kept``.

    A document is kept when it is more likely good than not and not more likely toxic than
    not.  ``labels`` has the ids of some documents with 0/1 columns ``quality`` and
    ``toxic``; without any usable label all documents are kept, with null posteriors.  A null
    text is empty, and null hosts and paths are each a site of their own.

    Each text is scored once and ``row`` is stored beside its scores, so name in ``carry``
    only the columns that are needed afterwards.
    """
    names = ("quality", "toxic")
    send_few_texts(docs.sparkSession)
    rows = docs.select(
        F.struct(*carry).alias("row"), F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.concat(F.lit("/"), F.col(host_col).cast("string")).alias("host"),
        F.concat(F.lit("/"), F.col(path_col).cast("string")).alias("path"),
    ).fillna("", ["host", "path"])
    model = fit(rows.select("id", "text"), labels.select(F.col(id_col).alias("id"), *names), names, setup)
    if model is None:
        return rows.select("row", *[F.lit(None).cast("double").alias(n) for n in names], F.lit(True).alias("kept"))

    @F.pandas_udf("array<double>")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    evidence = stage(rows.select("row", "host", "path", scores("text").alias("scores")), "evidence")
    evidence = evidence.select("row", "host", "path", *[F.get("scores", F.lit(k)).alias(n) for k, n in enumerate(names)])
    scored = evidence.join(site_posteriors(evidence, names), ["host", "path"])
    odds = {n: _logit(F.col(n)) + _logit(F.col(f"{n}_site")) - _logit(F.col(f"{n}_all")) for n in names}
    scored = scored.withColumns({n: 1 / (1 + F.exp(-o)) for n, o in odds.items()})
    return scored.select("row", *names, ((F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("kept"))
