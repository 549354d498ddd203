"""Find secrets in texts: a wide pattern, and a random forest that removes its false positives.

Every long run of key characters is a finding.  The forest, trained on labelled
findings, looks at the length, at changes between letters, digits and case, at
how much the run resembles ordinary words, at the path and at the words around.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwindows.llm.storage import stored

RUN = r"[A-Za-z0-9+/_\-]{20,}"
# Places where a run changes between letters and digits, or from lower to upper case.
TURNS = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"
WORD = r"[\p{L}\p{N}_]+|="
NEIGHBOURS = 3
EXAMPLE_PATH = r"(?i)test|example|sample|fixture|docs?/|\.lock$|\.md$"
FEATURES = ("length", "turns", "digits", "wordlike", "example_path")


def findings(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """Every long run of key characters: (id, path, start, candidate, around).

    ``start`` counts characters from 1.  A run that a text repeats is a finding
    at each place.  ``around`` are the nearest words before it, across other
    runs only if no word lies between, and the words after it up to the next
    run.  What follows without a space, as in minified JSON, names the next
    value and is left out.
    """
    texts = (
        docs.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), F.col(text_col).alias("text"))
        .where(F.col("text").rlike(RUN))
        .withColumn("uid", F.monotonically_increasing_id())
        .withColumn("runs", F.regexp_extract_all("text", F.lit(RUN), F.lit(0)))
        .withColumn("gaps", F.split("text", RUN, -1))  # one more than runs
    )
    runs = F.expr(rf"""
        transform(runs, (run, k) -> struct(k, run AS candidate, length(gaps[k]) AS gap,
            reverse(slice(reverse(regexp_extract_all(gaps[k], r'{WORD}', 0)), 1, {NEIGHBOURS})) AS before,
            slice(regexp_extract_all(regexp_replace(gaps[k + 1], r'^\S+', ''), r'{WORD}', 0), 1, {NEIGHBOURS}) AS after))""")
    earlier = Window.partitionBy("uid").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    before = F.last(F.when(F.size("before") > 0, F.col("before")), ignorenulls=True).over(earlier)
    return (
        texts.select("uid", "id", "path", F.explode(runs).alias("x"))
        .select("uid", "id", "path", "x.*")
        .withColumn("end", F.sum(F.col("gap") + F.length("candidate")).over(earlier))
        .withColumn("around", F.concat(F.coalesce(before, "before"), "after"))
        .select("id", "path", (F.col("end") - F.length("candidate") + 1).cast("int").alias("start"), "candidate", "around")
    )


def triples(text: Column) -> Column:
    """Runs of three characters in a text, in lower case."""
    return F.when(F.length(text) > 2, F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.lower(F.substring(text, i, F.lit(3)))))


def _described(found: DataFrame, common: list[str]) -> DataFrame:
    """``found`` with the features of the forest; ``common`` are letter triples of ordinary words."""
    candidate, own = F.col("candidate"), triples(F.col("candidate"))
    known = F.array_intersect(own, F.array(*map(F.lit, common)) if common else F.array().cast("array<string>"))
    return found.withColumns({
        "length": F.length(candidate).cast("double"),
        "turns": F.regexp_count(candidate, F.lit(TURNS)) / F.length(candidate),
        "digits": F.regexp_count(candidate, F.lit("[0-9]")) / F.length(candidate),
        "wordlike": F.size(known) / F.size(F.array_distinct(own)),
        "example_path": F.coalesce(F.col("path").rlike(EXAMPLE_PATH), F.lit(False)).cast("double"),
        "near": F.regexp_extract_all(F.lower(F.coalesce(F.array_join("around", " "), F.lit(""))), F.lit(WORD), F.lit(0)),
    })


def common_triples(labelled: DataFrame, least: int = 3) -> list[str]:
    """Letter triples of the words around labelled findings: the dictionary, at most 26 cubed entries."""
    words = labelled.select(F.explode("around").alias("word"))
    found = words.select(F.explode(triples(F.col("word"))).alias("t")).where(F.col("t").rlike("^[a-z]{3}$"))
    return sorted(row.t for row in found.groupBy("t").count().where(F.col("count") >= least).collect())


def train(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> tuple[PipelineModel, list[str]]:
    """Fit the forest to ``labelled`` (path, candidate, around, label), label 1 for a real secret."""
    common = common_triples(labelled)
    steps = [
        HashingTF(inputCol="near", outputCol="near_words", numFeatures=64, binary=True),
        VectorAssembler(inputCols=[*FEATURES, "near_words"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed),
    ]
    examples = _described(labelled, common).withColumn("label", F.col("label").cast("double"))
    return Pipeline(stages=steps).fit(examples.select("label", "near", *FEATURES)), common


def scan(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source", least: float = 0.5) -> DataFrame:
    """All findings in ``docs`` with the forest's verdict: (id, start, length, finding_sha256, probability, is_secret).

    The finding itself is not returned, so that results can be shared.  Null
    and empty texts have no findings; a null path is no example path.
    ``labelled`` must hold both real secrets and false positives.  If it is empty,
    as when it was made from an empty table, findings have no verdict (null).
    """
    examples, found = stored(labelled, "labelled-findings"), findings(docs, id_col, text_col, path_col)
    if examples.isEmpty():
        judged, secret = found, F.lit(None).cast("double")
    else:
        model, common = train(examples)
        judged, secret = model.transform(_described(found, common)), vector_to_array("probability")[1]
    return judged.select(
        F.col("id").alias(id_col), "start", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("finding_sha256"),
        secret.alias("probability"), (secret >= least).alias("is_secret"),
    )
