"""Descriptive statistics and comparisons of exam scores. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp

from tablestats.operators.describe import describe, dispersion
from tablestats.operators.histograms import histogram_with_breaks, kernel_density
from tablestats.operators.inference import mean_test, one_way_anova
from tablestats.operators.quantiles import Distribution
from tablestats.operators.ranking import top_n_with_ties
from tablestats.operators.reshape import unpivot_columns, add_missing_keys
from tablestats.plans import job
from tablestats.session import checkpoint
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

REASONING = "mod_razona_cuantitat_punt"
READING = "mod_lectura_critica_punt"
WRITING = "mod_comuni_escrita_punt"
MODULE_SCORE_COLUMNS = [REASONING, READING, WRITING]
SCALE_MIDPOINT = 100

# Source values for a validated result, the technical study level and a technical institution.
VALIDATED_STATUS = "PUBLICAR"
TECHNICAL_LEVEL = "TÉCNICO PROFESIONAL"
TECHNICAL_INSTITUTION = "TÉCNICA PROFESIONAL"


def _scores(results: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the module columns into one `score` row per candidate and `module`."""
    return unpivot_columns(results, MODULE_SCORE_COLUMNS, id_columns, "module", "score")


@job
def exam_results_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write technical candidates' validated results, and return summary statistics and outliers per module."""
    technical_results = read_table(spark, data_dir, "exam_results").where(
        (col("estu_estado") == VALIDATED_STATUS)
        & (col("estu_nivel_prgm_academico") == TECHNICAL_LEVEL)
    )
    detail_columns = [
        "estu_inst_municipio",
        "estu_genero",
        "estu_prgm_academico",
        "inst_nombre_institucion",
    ]
    scores = _scores(
        Store(spark, output).replace(
            "technical_results",
            technical_results.select(*MODULE_SCORE_COLUMNS, *detail_columns),
        )
    )
    summaries = scores.groupBy("module").agg(
        count("*").alias("candidates"),
        count_if(col("score").isNull()).alias("missing"),
        avg("score").alias("mean"),
        stddev_samp("score").alias("sd"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    outliers = (
        Distribution(scores, "score", ["module"]).boxplot().select("module", "outliers")
    )
    report = summaries.join(outliers, "module", "left")
    return add_missing_keys(
        report,
        ["module"],
        zip(MODULE_SCORE_COLUMNS),
        ["candidates", "missing", "outliers"],
    )


@job
def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classical and robust descriptive statistics of scores per study level and module."""
    results = read_table(spark, data_dir, "exam_results").withColumnRenamed(
        "estu_nivel_prgm_academico", "study_level"
    )
    stats = describe(
        _scores(results, "study_level"), "score", ["study_level", "module"]
    )
    return stats.withColumnsRenamed(
        {"min": "min_score", "max": "max_score", "range": "score_range"}
    )


@job
def score_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reasoning score dispersion per programme, and the fraction within 1, 2 and 3 standard deviations."""
    results = read_table(spark, data_dir, "exam_results").withColumnRenamed(
        "estu_prgm_academico", "programme"
    )
    return dispersion(
        results.where("programme IS NOT NULL"), REASONING, ["programme"]
    ).selectExpr(
        "programme",
        "k",
        "n",
        "range AS score_range",
        "mean_abs_deviation",
        "var_population",
        "var_sample",
        "sd",
        "variation",
        "share_within",
        "chebyshev_bound",
        "empirical_rule",
    )


@job
def score_density_by_gender(
    spark: SparkSession, data_dir: str, points: int = 128
) -> DataFrame:
    """Compute kernel density estimates of scores per module and gender, to compare the distributions."""
    results = read_table(spark, data_dir, "exam_results").withColumnRenamed(
        "estu_genero", "gender"
    )
    scores = _scores(results.where("gender IN ('F', 'M')"), "gender")
    return kernel_density(scores, "score", ["module", "gender"], points)


@job
def score_histogram_by_gender(
    spark: SparkSession, data_dir: str, width: int = 10
) -> DataFrame:
    """Compute score histograms per module and gender, using shared bins that cover the full scale."""
    results = read_table(spark, data_dir, "exam_results").withColumnRenamed(
        "estu_genero", "gender"
    )
    scores = _scores(results.where("gender IN ('F', 'M')"), "gender")
    return histogram_with_breaks(
        scores,
        "score",
        range(0, 2 * SCALE_MIDPOINT + width, width),
        ["module", "gender"],
    )


@job
def score_mean_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each institution's mean reading score against the scale midpoint, with 95% and 99% confidence intervals."""
    results = read_table(spark, data_dir, "exam_results").withColumnRenamed(
        "inst_nombre_institucion", "institution"
    )
    return mean_test(
        results.where("institution IS NOT NULL"),
        READING,
        ["institution"],
        expected=SCALE_MIDPOINT,
    )


@job
def score_comparison_anova(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run one-way ANOVAs of scores by module, gender and institution; write each module's confidence intervals."""
    factors = ["module", "estu_genero", "inst_nombre_institucion"]
    scores = _scores(read_table(spark, data_dir, "exam_results"), *factors[1:])
    Store(spark, output).replace(
        "module_means",
        mean_test(scores, "score", ["module"]).drop("t_value", "p_value"),
    )
    observations = unpivot_columns(
        scores, factors, ["score"], "factor", "level", as_type="string"
    )
    tests = one_way_anova(observations, "score", "level", ["factor"])
    return add_missing_keys(tests, ["factor"], zip(factors), ["n", "levels"])


@job
def top_institutions(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each town's top technical institutions by mean reasoning score, including ties."""
    mean_scores = (
        read_table(spark, data_dir, "exam_results")
        .where(col("inst_caracter_academico") == TECHNICAL_INSTITUTION)
        .selectExpr(
            "estu_inst_municipio AS town",
            "inst_nombre_institucion AS institution",
            REASONING,
        )
        .dropna()
        .groupBy("town", "institution")
        .agg(count("*").alias("candidates"), avg(REASONING).alias("mean_score"))
    )
    return top_n_with_ties(
        checkpoint(mean_scores), "mean_score", top, ["town"], "town_rank"
    )
