"""Schemas, CSV dialects and readers for the input tables."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tablestats.sources.delimited import Dialect, read_delimited
from tablestats.sources.store import exists

SCHEMAS = {
    "trips": """seq_id bigint, trip_id bigint, status string, duration int, start_date string, strt_statn bigint,
        end_date string, end_statn bigint, bike_nr string, subsc_type string, zip_code string, birth_date int,
        gender string""",
    "stations": "id bigint, terminal string, station string, municipal string, lat double, lng double, status string",
    "crimes": """incident_number string, offense_code_group string, occurred_at timestamp_ntz, latitude double,
        longitude double, remarks string""",
    "neighborhoods": "feature_id bigint, feature string",
    "films": """film_id bigint, title string, description string, rental_duration int,
        categories array<struct<category_id: int, name: string>>""",
    "rentals": """rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, film_id bigint,
        customer_id bigint, store_id bigint, store_address string, return_date timestamp_ntz""",
    "payments": """payment_id bigint, customer_id bigint, rental_id bigint, amount decimal(5,2),
        payment_date timestamp_ntz, last_update timestamp_ntz""",
    "houses": """id bigint, mssubclass int, mszoning string, lotfrontage int, lotarea int, street string,
        alley string, lotshape string, landcontour string, utilities string, lotconfig string, landslope string,
        neighborhood string, condition1 string, condition2 string, bldgtype string, housestyle string,
        overallqual int, overallcond int, yearbuilt int, yearremodadd int, roofstyle string, roofmatl string,
        exterior1st string, exterior2nd string, masvnrtype string, masvnrarea int, exterqual string,
        extercond string, foundation string, bsmtqual string, bsmtcond string, bsmtexposure string,
        bsmtfintype1 string, bsmtfinsf1 int, bsmtfintype2 string, bsmtfinsf2 int, bsmtunfsf int, totalbsmtsf int,
        heating string, heatingqc string, centralair string, electrical string, x1stflrsf int, x2ndflrsf int,
        lowqualfinsf int, grlivarea int, bsmtfullbath int, bsmthalfbath int, fullbath int, halfbath int,
        bedroom int, kitchen int, kitchenqual string, totrmsabvgrd int, functional string, fireplaces int,
        fireplacequ string, garagetype string, garageyrblt int, garagefinish string, garagecars int,
        garagearea int, garagequal string, garagecond string, paveddrive string, wooddecksf int, openporchsf int,
        enclosedporch int, x3ssnporch int, screenporch int, poolarea int, poolqc string, fence string,
        miscfeature string, miscval int, mosold int, yrsold int, saletype string, salecondition string,
        saleprice int""",
    "exam_results": """estu_consecutivo string, estu_estado string, estu_genero string,
        estu_nivel_prgm_academico string, estu_prgm_academico string, estu_inst_municipio string,
        inst_nombre_institucion string, inst_caracter_academico string, mod_razona_cuantitat_punt double,
        mod_lectura_critica_punt double, mod_comuni_escrita_punt double""",
    "bike_days": """instant bigint, system_id bigint, dteday date, season int, yr int, mnth int, holiday int,
        weekday int, workingday int, weathersit int, temp double, atemp double, hum double, windspeed double,
        casual int, registered int, cnt int""",
    "quotes": "quote_id bigint, market_id bigint, symbol string, trade_date date, price double",
    "employment": """area_id bigint, mes date, unemployment_rate double, employed double, unemployed double,
        inactive double""",
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

# Tables whose text files are not plain comma-separated UTF-8 with one record per line.
DIALECTS = {
    "crimes": Dialect(separator=";", multiline=True),
    "exam_results": Dialect(separator=";", encoding="ISO-8859-1", multiline=True),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, own_columns: bool = False
) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, falling back to the delimited files in `<name>.csv`.

    With `own_columns`, the Parquet schema is inferred from the files instead of taken from `SCHEMAS`.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if exists(spark, csv_path) and not exists(spark, parquet_path):
        return read_delimited(
            spark, csv_path, SCHEMAS[name], DIALECTS.get(name, Dialect())
        )
    return (spark.read if own_columns else spark.read.schema(SCHEMAS[name])).parquet(
        parquet_path
    )


def literal_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs. Exploding it is equivalent to a cross join with `rows`."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return from_json(lit(json.dumps(records)), ArrayType(row_type))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, reading it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(inline(literal_rows(rows, schema)))
