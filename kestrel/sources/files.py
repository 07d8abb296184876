"""File and catalog sources and sinks: JSON lines, Parquet, Avro, catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred from the data unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a table, vector columns included (they are stored as their struct form)."""
    df.write.mode(mode).parquet(path)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table or view of the session catalog, by name."""
    return spark.read.table(name)


def avro_reader_schema(fields: T.StructType) -> str:
    """An Avro record schema (JSON) for a flat Spark schema; nullable fields become unions."""
    import json

    names = {
        T.LongType: "long",
        T.IntegerType: "int",
        T.StringType: "string",
        T.DoubleType: "double",
        T.FloatType: "float",
        T.BooleanType: "boolean",
    }

    def avro_type(dt):
        if isinstance(dt, T.ArrayType):
            return {"type": "array", "items": avro_type(dt.elementType)}
        return names[type(dt)]

    out = []
    for f in fields.fields:
        t = avro_type(f.dataType)
        out.append({"name": f.name, "type": ["null", t] if f.nullable else t})
    return json.dumps({"type": "record", "name": "Record", "fields": out})


def read_avro(spark: SparkSession, path: str, fields: T.StructType) -> DataFrame:
    """Avro records narrowed to the fields of a reader schema.

    Uses Spark's Avro source when it is installed. Otherwise the records are
    read through the Avro library's text input format, which renders each
    record as JSON, and the reader schema's fields are parsed from that JSON.
    """
    try:
        return (
            spark.read.format("avro")
            .option("avroSchema", avro_reader_schema(fields))
            .load(path)
            .select(*[f.name for f in fields.fields])
        )
    except AnalysisException:
        pass
    records = spark.sparkContext.hadoopFile(
        path,
        "org.apache.avro.mapred.AvroAsTextInputFormat",
        "org.apache.hadoop.io.Text",
        "org.apache.hadoop.io.NullWritable",
    )
    text = spark.createDataFrame(records.map(lambda kv: (kv[0],)), "json string")
    parsed = text.select(F.from_json("json", fields).alias("r"))
    return parsed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in fields.fields])
