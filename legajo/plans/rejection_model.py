"""Which pending hires the labour authority is likely to reject.

A training row is one past attempt to file a hire that was not filed yet, labelled by
whether that attempt was rejected.  Features are what was known before it: native column
expressions over the prepared hire (missing master data, unreadable or ambiguous signing
date, RUT spelling, schedule article, fixed term, decoded contract categories) and how often
the same key had been rejected already.  Two Spark ML logistic regressions are fitted, each on
half of the keys, and score the pending hires of the other half, so no hire is scored by a
model that saw its own attempts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legajo.functions.dates import prepared_date_text, read_day_first, read_month_first
from legajo.functions.keys import is_successful
from legajo.functions.text import normalize_rut
from legajo.operators.filed import exclude_filed, with_ledger_key
from legajo.plans.filings import HIRE, KEY, KEY_DATE, PRIMARY_DATE, PRIMARY_TEXT, FilingInputs
from legajo.session import reliable_checkpoint, work_path

EARLIER_REJECTIONS = "f_rechazos_previos"
NUMERIC_FEATURES = ["f_sin_maestro", "f_fecha_ilegible", "f_fecha_ambigua", "f_rut_irregular",
                    "f_articulo_38", "f_plazo_fijo", "f_sin_fecha_clave", EARLIER_REJECTIONS]
CATEGORICAL_FEATURES = ["TIPO_CONTRATO", "TIPO_JORNADA", "REM_FORMA_PAGO", "TURNOS"]
SCORE_COLUMNS = ["clave", "RUT_TRABAJADOR", "FECHA_SUSCRPCION", "probabilidad_rechazo", "riesgo"]


def features(prepared: DataFrame) -> DataFrame:
    """Indicator and filled categorical columns of prepared hire rows, with what a score names."""
    s = prepared_date_text(F.col(PRIMARY_TEXT))
    mdy, dmy = read_month_first(s), read_day_first(s)
    rut = F.col("RUT_TRABAJADOR")
    flags = {
        "f_sin_maestro": F.col("NOMBRES").isNull(),
        "f_fecha_ilegible": F.col(PRIMARY_DATE).isNull(),
        "f_fecha_ambigua": F.coalesce(mdy.isNotNull() & dmy.isNotNull() & (mdy != dmy), F.lit(False)),
        "f_rut_irregular": F.coalesce(rut != normalize_rut(rut), F.lit(True)) | F.coalesce(rut.contains("k"), F.lit(False)),
        "f_articulo_38": F.col("ARTICULO_38") == F.lit("Si"),
        "f_plazo_fijo": F.col("FECHA_FIN_RELABORAL").isNotNull(),
        "f_sin_fecha_clave": F.col(KEY_DATE).isNull(),
    }
    out = prepared.withColumns({k: F.coalesce(v, F.lit(False)).cast("double") for k, v in flags.items()})
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit("(vacío)")) for c in CATEGORICAL_FEATURES})
    return out.select(KEY, "RUT_TRABAJADOR", "FECHA_SUSCRPCION", *flags, *CATEGORICAL_FEATURES)


def filing_attempts(ledger: DataFrame) -> DataFrame:
    """Each load in which a hire key was tried before it was filed: whether it was rejected
    (``label``) and how many loads had rejected the key before.

    Rows of one load count as one attempt, rejected unless one of them succeeded.
    """
    loads = (with_ledger_key(ledger.filter(F.col("flujo") == F.lit(HIRE))).groupBy("clave", "fecha_carga")
             .agg(F.bool_or(is_successful(F.col("estado"), F.col("detalle"))).alias("_ok")))
    before = Window.partitionBy("clave").orderBy("fecha_carga").rowsBetween(Window.unboundedPreceding, -1)
    tried = loads.withColumns({
        EARLIER_REJECTIONS: F.coalesce(F.count_if(~F.col("_ok")).over(before), F.lit(0)).cast("double"),
        "_filed": F.coalesce(F.bool_or("_ok").over(before), F.lit(False)),
        "label": (~F.col("_ok")).cast("double")})
    return tried.filter(~F.col("_filed")).select("clave", EARLIER_REJECTIONS, "label")


def training_rows(inputs: FilingInputs, hires: DataFrame | None = None) -> DataFrame:
    """One row per attempt and hire row of its key, with the features known before the attempt."""
    hires = features(inputs.prepared(HIRE)) if hires is None else hires
    attempts = filing_attempts(inputs.ledger)
    return hires.join(attempts, hires[KEY] == attempts["clave"]).drop("clave")


def with_earlier_rejections(hires: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pending hires with the number of loads that rejected them so far."""
    rejected = filing_attempts(ledger).groupBy("clave").agg(F.sum("label").alias(EARLIER_REJECTIONS))
    return (hires.join(rejected, hires[KEY] == rejected["clave"], "left").drop("clave")
            .fillna(0.0, [EARLIER_REJECTIONS]))


def key_share(seed: int = 7) -> Column:
    """A number from 0 to 1 that every row of a key shares; rows without a key get one too."""
    return F.pmod(F.xxhash64(F.col(KEY), F.lit(seed)), F.lit(1000)) / F.lit(1000.0)


def _pipeline(max_iter: int, reg_param: float) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg_param, elasticNetParam=0.0),
    ])


@dataclass
class RejectionModel:
    model: PipelineModel

    def score(self, hires: DataFrame) -> DataFrame:
        """Rejection risk of hires that carry every feature column."""
        scored = self.model.transform(hires)
        p = vector_to_array(F.col("probability"))[1]
        return scored.select(
            F.col(KEY).alias("clave"), "RUT_TRABAJADOR", "FECHA_SUSCRPCION",
            p.alias("probabilidad_rechazo"),
            F.when(p >= 0.5, F.lit("alto")).when(p >= 0.25, F.lit("medio"))
            .otherwise(F.lit("bajo")).alias("riesgo"))


def fit_rejection_model(train: DataFrame, max_iter: int = 20, reg_param: float = 0.01) -> RejectionModel:
    """Fit on a checkpointed copy: the optimiser passes over the data many times, and
    recomputing the decode and join plan on every pass would dominate the cost.

    The model is saved and loaded, which drops its training summary: that holds the session, which
    can't be sent to tasks once it has used an observation."""
    path = work_path(train.sparkSession, "rejection_model")
    _pipeline(max_iter, reg_param).fit(reliable_checkpoint(train)).save(path)
    return RejectionModel(PipelineModel.load(path))


def held_out_auc(inputs: FilingInputs, test_fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """(area under ROC on held-out keys, share of rejected rows among them).

    Keys are split by a hash of the key, so every row of a key falls on one side.
    """
    rows = reliable_checkpoint(training_rows(inputs))
    train = rows.filter(key_share(seed) >= test_fraction)
    test = rows.filter(key_share(seed) < test_fraction)
    model = fit_rejection_model(train).model
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    share = test.agg(F.avg("label")).first()[0]
    return auc, share


def filing_rejection_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection risk of every pending hire, from models fitted on the attempts of other hires."""
    inputs = FilingInputs.from_tables(spark, tables_dir)
    hires = reliable_checkpoint(features(inputs.prepared(HIRE)))
    train = reliable_checkpoint(training_rows(inputs, hires))
    waiting = with_earlier_rejections(exclude_filed(hires, F.col(KEY), inputs.filed_ids(HIRE)),
                                      inputs.ledger)
    first_half = key_share() < 0.5
    scores = [fit_rejection_model(train.filter(~half)).score(waiting.filter(half)) for half in (first_half, ~first_half)]
    return scores[0].unionByName(scores[1])
