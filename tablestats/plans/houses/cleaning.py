"""Cleaning, column selection and derived columns for the wide house sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log, log10, rint

from tablestats.functions.arithmetic import (
    floor_divmod,
    is_close,
    safe_divide,
    safe_sqrt,
)
from tablestats.operators import columns
from tablestats.operators.cleaning import (
    Category,
    CleaningRecipe,
    category_levels,
    clean,
    exclude_rows,
    with_codes,
)
from tablestats.operators.inference import fit_line
from tablestats.operators.reshape import unpivot_columns, add_missing_keys
from tablestats.plans import job
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

# Category levels from the data dictionary, in ascending order. "NA" means the house does not have the feature.
NA_LEVEL = "NA"
RATING_LEVELS = tuple(range(1, 11))
QUALITY_LEVELS = ("Po", "Fa", "TA", "Gd", "Ex")
BASEMENT_FINISH_LEVELS = (NA_LEVEL, "Unf", "LwQ", "Rec", "BLQ", "ALQ", "GLQ")

FIXED_LEVEL_CATEGORIES = {
    "alley": Category((NA_LEVEL, "Pave", "Grvl"), fill=NA_LEVEL),
    "lotshape": Category(("IR3", "IR2", "IR1", "Reg"), ordered=True),
    "overallqual": Category(RATING_LEVELS, ordered=True),
    "overallcond": Category(RATING_LEVELS, ordered=True),
    "exterqual": Category(QUALITY_LEVELS, ordered=True),
    "extercond": Category(QUALITY_LEVELS, ordered=True),
    "bsmtqual": Category((NA_LEVEL, *QUALITY_LEVELS), ordered=True),
    "bsmtcond": Category((NA_LEVEL, *QUALITY_LEVELS), ordered=True, fill=NA_LEVEL),
    "bsmtexposure": Category(
        (NA_LEVEL, "No", "Mn", "Av", "Gd"), ordered=True, fill=NA_LEVEL
    ),
    "bsmtfintype1": Category(BASEMENT_FINISH_LEVELS, ordered=True, fill=NA_LEVEL),
    "bsmtfintype2": Category(BASEMENT_FINISH_LEVELS, ordered=True, fill=NA_LEVEL),
    "heatingqc": Category(QUALITY_LEVELS, ordered=True),
    "centralair": Category(("N", "Y")),
    "electrical": Category(("Mix", "FuseP", "FuseF", "FuseA", "SBrkr")),
    "kitchenqual": Category(QUALITY_LEVELS, ordered=True),
    "fireplacequ": Category((NA_LEVEL, *QUALITY_LEVELS), ordered=True, fill=NA_LEVEL),
    "garagetype": Category(
        (NA_LEVEL, "Detchd", "CarPort", "BuiltIn", "Basment", "Attchd", "2Types")
    ),
    "garagefinish": Category((NA_LEVEL, "Unf", "RFn", "Fin")),
    "garagequal": Category((NA_LEVEL, *QUALITY_LEVELS), ordered=True, fill=NA_LEVEL),
    "garagecond": Category((NA_LEVEL, *QUALITY_LEVELS), ordered=True),
    "poolqc": Category((NA_LEVEL, *QUALITY_LEVELS), ordered=True, fill=NA_LEVEL),
    "fence": Category(
        (NA_LEVEL, "MnWw", "GdWo", "MnPrv", "GdPrv"), ordered=True, fill=NA_LEVEL
    ),
    "miscfeature": Category(
        (NA_LEVEL, "TenC", "Shed", "Othr", "Gar2", "Elev"), fill=NA_LEVEL
    ),
}

# Categorical columns whose levels are inferred from the data.
OPEN_CATEGORY_COLUMNS = """mssubclass mszoning street landcontour utilities lotconfig landslope neighborhood condition1
    condition2 bldgtype housestyle roofstyle roofmatl exterior1st exterior2nd masvnrtype foundation heating
    functional paveddrive saletype salecondition""".split()

HOUSE_RECIPE = CleaningRecipe(
    categories=FIXED_LEVEL_CATEGORIES
    | dict.fromkeys(OPEN_CATEGORY_COLUMNS, Category()),
    dates={
        "yearbuilt": ["yearbuilt"],
        "yearremodadd": ["yearremodadd"],
        "datesold": ["yrsold", "mosold"],
    },
    required=["lotfrontage", "masvnrarea", "electrical", "garageyrblt"],
)


@job
def houses_clean_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full cleaned `houses` table and its category `levels`; return the main columns with category codes."""
    raw_houses = columns.rename_columns(
        read_table(spark, data_dir, "houses", own_columns=True), str.lower
    )
    tables = Store(spark, output).replace_all(
        houses=clean(raw_houses, HOUSE_RECIPE),
        levels=category_levels(raw_houses, HOUSE_RECIPE),
    )
    unencoded_columns = [
        "lotshape",
        "alley",
        "electrical",
        "bsmtexposure",
        "fireplacequ",
        "garagetype",
        "poolqc",
        "fence",
    ]
    columns_to_encode = [
        "overallqual",
        "exterqual",
        "bsmtqual",
        "garagequal",
        "neighborhood",
    ]
    return with_codes(tables["houses"], columns_to_encode, tables["levels"]).select(
        "id",
        "lotfrontage",
        *unencoded_columns,
        *(f"{name}_code" for name in columns_to_encode),
        *HOUSE_RECIPE.dates,
        "saleprice",
    )


@job
def house_price_exploration(
    spark: SparkSession, data_dir: str, largest_lot: int = 20_000
) -> DataFrame:
    """Regress price separately on lot area, year built and year remodelled, excluding lots above `largest_lot`."""
    recipe = CleaningRecipe(
        categories={"electrical": FIXED_LEVEL_CATEGORIES["electrical"]},
        required=HOUSE_RECIPE.required,
    )
    houses = exclude_rows(
        clean(read_table(spark, data_dir, "houses"), recipe),
        col("lotarea") > largest_lot,
    )
    predictors = ["lotarea", "yearbuilt", "yearremodadd"]
    linear_fits = fit_line(
        unpivot_columns(houses, predictors, ["saleprice"], "variable"),
        "saleprice",
        "value",
        ["variable"],
    )
    report = linear_fits.select("variable", "n", "correlation", "slope", "intercept")
    return add_missing_keys(report, ["variable"], zip(predictors), ["n"])


@job
def house_column_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to November and December sales with a high price or good kitchen quality, then apply column selectors."""
    filtered_sales = read_table(spark, data_dir, "houses", own_columns=True).where(
        "mosold IN (11, 12) AND (saleprice >= 200000 OR kitchenqual IN ('Gd', 'Ex'))"
    )
    selected = columns.select_columns(
        filtered_sales,
        "saleprice",
        1,
        columns.span("overallqual", "yearremodadd"),
        columns.starting_with("garage"),
        columns.ending_with("porch"),
        columns.containing("bath"),
        columns.matching(r"^x\d"),
    )
    result = columns.drop_columns(selected, columns.span("garagequal", "garagecond"))
    return result.withColumnRenamed("saleprice", "price")


@job
def house_derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ratios, logarithms, rounded prices and decades since 1970 per house. Undefined values are null."""
    decade, year_in_decade = floor_divmod(col("yearbuilt").cast("long") - 1970, 10)
    measures = {
        "price_per_sqft": safe_divide("saleprice", "grlivarea"),
        "log_price_per_sqft": log("price_per_sqft"),
        "log10_price": log10("saleprice"),
        "price_thousands": rint(col("saleprice") / 1000).cast("long"),
        "lot_side": safe_sqrt("lotarea"),
        "decade": decade,
        "year_in_decade": year_in_decade,
        "floors_add_up": is_close(
            safe_divide("x1stflrsf", "grlivarea")
            + safe_divide("x2ndflrsf", "grlivarea"),
            1,
        ),
    }
    return columns.derive_columns(
        read_table(spark, data_dir, "houses"), **measures
    ).select("id", *measures)
