"""Verdict-status model: learn a sample's status from its metadata, its
analysis report and the signatures it matches, then score every sample.

Everything runs as Spark ML stages on distributed frames: hashed features
(fixed width, no dictionary to collect), TF-IDF over the analysis text and a
multinomial logistic regression fitted with tree aggregation.  Per-sample
signature evidence is aggregated from the link feed before it is joined, so a
signature that matches a tenth of all samples adds one small row per sample.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import numbers, text
from quayside.operators import relational
from quayside.plans import samples as sample_plans
from quayside.session import shared_dir

# Verdict codes a status may take.
STATUS_CODES = (0, 1, 2, 3)
TEXT_FEATURES = 1 << 14
META_FEATURES = 1 << 12
CATEGORY_FEATURES = 1 << 8
HOLDOUT_SHARE = 0.2
SEED = 42
# Regularisation strengths tried; the one with the best validation accuracy
# (on a further split of the training rows) is refitted on all of them.
REG_PARAMS = (0.1, 1.0, 10.0, 100.0)


def signature_evidence(links: DataFrame, signatures: DataFrame) -> DataFrame:
    """Per sample id: distinct matched signatures and the set of their categories."""
    pairs = links.where(F.col("mid").isNotNull() & F.col("sid").isNotNull()).select("mid", "sid").distinct()
    cats = relational.per_key_side(
        signatures.select("sid", F.lower("category").alias("category")).where(F.col("category").isNotNull()).distinct()
    )
    per_sig = pairs.groupBy("mid").agg(F.count(F.lit(1)).alias("matched_signatures"))
    per_cat = pairs.join(cats, "sid").groupBy("mid").agg(F.collect_set("category").alias("categories"))
    return per_sig.join(per_cat, "mid", "left")


def model_frame(samples: DataFrame, evidence: DataFrame) -> DataFrame:
    """One row per current sample with its label (NULL when the status is not a
    verdict code) and raw feature columns."""
    current = sample_plans.latest_samples(samples)
    status = numbers.digits_to_number("status", "int")
    label = F.when(status.isin(*STATUS_CODES), status.cast("double"))
    size = numbers.try_decimal("size").cast("double")
    return current.join(evidence, "mid", "left").select(
        "sha256",
        "mid",
        "status",
        label.alias("label"),
        F.coalesce(F.col("analysis"), F.lit("")).alias("analysis"),
        text.normalised_key("filetype").alias("f_filetype"),
        text.normalised_key("source").alias("f_source"),
        text.normalised_key("type").alias("f_type"),
        text.normalised_key("platform").alias("f_platform"),
        sample_plans.family_key().alias("f_family"),
        F.log1p(F.greatest(F.coalesce(size, F.lit(0.0)), F.lit(0.0))).alias("f_log_size"),
        F.log1p(F.coalesce(F.col("matched_signatures"), F.lit(0)).cast("double")).alias("f_log_signatures"),
        F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("f_categories"),
    )


def status_pipeline() -> Pipeline:
    """Feature stages: analysis-text TF-IDF, hashed categories and metadata, assembled."""
    tokens = RegexTokenizer(inputCol="analysis", outputCol="_tokens", pattern=r"[^\p{L}\p{N}_]+", minTokenLength=2)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=TEXT_FEATURES)
    idf = IDF(inputCol="_tf", outputCol="_text", minDocFreq=2)
    cats = HashingTF(inputCol="f_categories", outputCol="_cats", numFeatures=CATEGORY_FEATURES, binary=True)
    meta = FeatureHasher(
        inputCols=["f_filetype", "f_source", "f_type", "f_platform", "f_family"],
        outputCol="_meta",
        numFeatures=META_FEATURES,
    )
    assemble = VectorAssembler(
        inputCols=["_text", "_cats", "_meta", "f_log_size", "f_log_signatures"], outputCol="features"
    )
    features = Pipeline(stages=[tokens, tf, idf, cats, meta, assemble])
    return features


def fit_status_model(frame: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on a random share of the labelled rows; returns the model, the
    training rows and the held-out rows.

    Features are fitted once; the regression's strength is chosen by
    validation accuracy on a split of the training rows.
    """
    labelled = frame.where(F.col("label").isNotNull())
    train, holdout = labelled.randomSplit([1 - HOLDOUT_SHARE, HOLDOUT_SHARE], seed=SEED)
    features = status_pipeline().fit(train)
    lr = LogisticRegression(family="multinomial", maxIter=60, elasticNetParam=0.0)
    vectors = features.transform(train).select("features", "label").persist()
    try:
        tuned = TrainValidationSplit(
            estimator=lr,
            estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(REG_PARAMS)).build(),
            evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
            trainRatio=0.75,
            seed=SEED,
            parallelism=len(REG_PARAMS),
        ).fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[*features.stages, tuned.bestModel]), train, holdout


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Predicted status and its probability for every row."""
    scored = model.transform(frame)
    prob = vector_to_array(F.col("probability"))
    return scored.select(
        "sha256",
        "mid",
        "status",
        F.col("prediction").cast("int").alias("predicted_status"),
        F.array_max(prob).alias("confidence"),
    )


def sample_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the status model on current samples and score every one of them.

    Output: sha256, mid, status (as delivered), predicted_status, confidence
    and ``split`` (``train``, ``holdout`` or ``unlabelled``).
    """
    shared_dir(spark)
    evidence = signature_evidence(sample_plans.links(spark, data_dir), sample_plans.signatures(spark, data_dir))
    frame = model_frame(sample_plans.samples(spark, data_dir), evidence).checkpoint(eager=True)
    model, train, holdout = fit_status_model(frame)
    split = (
        train.select("sha256", F.lit("train").alias("split"))
        .unionByName(holdout.select("sha256", F.lit("holdout").alias("split")))
    )
    out = score(model, frame).join(split, "sha256", "left")
    return out.withColumn("split", F.coalesce("split", F.lit("unlabelled")))


def accuracy(scored: DataFrame) -> float:
    """Share of rows whose predicted status equals the delivered status."""
    row = scored.select(
        F.avg((F.col("predicted_status").cast("string") == F.col("status")).cast("double"))
    ).first()
    return float(row[0] or 0.0)
