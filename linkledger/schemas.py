"""Fixed schemas of the inputs and outputs. Readers never infer a schema."""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Term dictionary as read from CSV: every column a nullable string.
DRUGS = _strings("atccode", "drug")
# Trial registrations and article records as read from CSV or JSON.
CLINICAL_TRIALS = _strings("id", "scientific_title", "date", "journal")
ARTICLES = _strings("id", "title", "date", "journal")
# Tables as stored, with the file each row came from.
CLINICAL_TRIALS_STORED = _strings("id", "scientific_title", "date", "journal",
                                  "source_file")
ARTICLES_STORED = _strings("id", "title", "date", "journal", "source_file")

# Dated drug-journal edge list written by the mention job.
EDGES = _strings("drug", "journal", "clinical_trial", "pubmed", "date")
# Journals mentioning the most distinct drugs.
TOP_JOURNALS = StructType([
    StructField("journal", StringType(), True),
    StructField("drugs_count", LongType(), True),
])

PRODUCTS = StructType([
    StructField("product_id", LongType(), True),
    StructField("product_type", StringType(), True),
    StructField("product_name", StringType(), True),
])

# Load and change times are wall-clock values stored without a time zone.
TRANSACTIONS = StructType([
    StructField("date", DateType(), True),
    StructField("order_id", LongType(), True),
    StructField("client_id", LongType(), True),
    StructField("prod_id", LongType(), True),
    StructField("prod_price", DoubleType(), True),
    StructField("prod_qty", IntegerType(), True),
    StructField("ingested_at", TimestampNTZType(), True),
])

NOMENCLATURE_CHANGES = StructType([
    StructField("change_id", LongType(), True),
    StructField("changed_at", TimestampNTZType(), True),
    StructField("op", StringType(), True),
    StructField("product_id", LongType(), True),
    StructField("new_product_id", LongType(), True),
    StructField("new_product_type", StringType(), True),
    StructField("new_product_name", StringType(), True),
])

PRODUCT_HISTORY = StructType([
    StructField("product_id", LongType(), True),
    StructField("product_type", StringType(), True),
    StructField("product_name", StringType(), True),
    StructField("valid_from", TimestampNTZType(), True),
    StructField("valid_to", TimestampNTZType(), True),
    StructField("is_current", BooleanType(), True),
])

# Declared widths of the product table's text columns.
PRODUCT_TYPE_WIDTH = 10
PRODUCT_NAME_WIDTH = 64
