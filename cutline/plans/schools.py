"""Build the school dimension and run data quality checks on school names and attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, min_by, struct

from cutline.functions.labels import capital_label, level_tags
from cutline.functions.text import strip_brackets
from cutline.functions.tracks import HISTORY
from cutline.operators.edit_distance import find_closest_names
from cutline.operators.graph import connected_components
from cutline.operators.selection import first_per_key
from cutline.operators.set_similarity import find_similar_sets
from cutline.operators.skew import lookup_join
from cutline.schemas import UPLOAD_HEADERS, get_headers
from cutline.sinks.destination import Destination
from cutline.sinks.workbooks import write_workbooks
from cutline.sources.tables import read_table, require_columns
from cutline.storage import materialize

SCHOOL_WORKBOOK = "院校_说明表"
SCHOOL_TABLE = "school_info"
SCHOOL_HEADERS = get_headers("school_name", "province", "city", "school_level")
# Each workbook is written by a single task, so larger tables are split to write in parallel.
SCHOOLS_PER_BOOK = 50_000

# Elite school designations mapped to their flag columns, in display order.
_LEVEL_FLAGS = {"985": "is_985", "211": "is_211", "双一流": "is_double_first"}
_ATTRIBUTES = ["province", "city", "is_capital", *_LEVEL_FLAGS.values()]
_LISTING_COLUMNS = list(UPLOAD_HEADERS["schools"])


def _listing_order() -> Column:
    """Return the listing sort key: history track before physics, then source row order."""
    return struct(col("track") != HISTORY, "listing_id")


def build_school_dimension(
    listings: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one row per school name within ``scope_keys``, keeping the first listing."""
    require_columns(listings, _LISTING_COLUMNS, "school_listings")
    keys = [*scope_keys, "school_name"]
    ordered = listings.select(*keys, *_ATTRIBUTES, _listing_order().alias("order"))
    flags = {tag: col(flag) for tag, flag in _LEVEL_FLAGS.items()}
    return first_per_key(ordered, keys, ["order"]).select(
        *keys,
        "province",
        capital_label(col("city"), col("is_capital")).alias("city"),
        level_tags(flags).alias("school_level"),
    )


def school_dimension(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Build the school dimension and publish it as workbooks and the SQL table ``school_info``."""
    to = to or Destination(spark)
    schools = build_school_dimension(read_table(spark, data_dir, "school_listings"))
    with to.release("school_dimension") as release:
        schools = release.write(schools)
        release.replace_tables({SCHOOL_TABLE: schools})
        name = lit(SCHOOL_WORKBOOK)
        order_by = ["school_name"]
        write_workbooks(
            schools,
            release.files,
            name,
            order_by,
            SCHOOL_HEADERS,
            rows_per_book=SCHOOLS_PER_BOOK,
        )
    return schools


def distinct_school_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate school listings and count the occurrences of each."""
    return (
        read_table(spark, data_dir, "school_listings")
        .groupBy(*_LISTING_COLUMNS)
        .agg(
            F.min("listing_id").alias("first_listing_id"), count("*").alias("n_copies")
        )
        .select("first_listing_id", *_LISTING_COLUMNS, "n_copies")
    )


def school_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each school's conflicting attributes, with the retained and most frequent values.

    The school dimension keeps the first listing, so a ``kept_value`` that differs from
    ``common_value`` is probably a data entry error that propagates to every shortlist.
    """
    variants = (
        read_table(spark, data_dir, "school_listings")
        .filter(col("school_name").isNotNull())
        .groupBy("school_name", *_ATTRIBUTES, "track")
        .agg(count("*").alias("n"), F.min("listing_id").alias("listing_id"))
        .withColumn("order", _listing_order())
    )
    value_counts = (
        variants.unpivot(
            ["school_name", "n", "order"], _ATTRIBUTES, "attribute_name", "value"
        )
        .groupBy("school_name", "attribute_name", "value")
        .agg(F.sum("n").alias("n"), F.min("order").alias("order"))
    )
    frequency_order = struct(-col("n"), isnull("value"), "value")
    return (
        value_counts.groupBy("school_name", "attribute_name")
        .agg(
            count("*").alias("n_values"),
            F.sum("n").alias("n_listings"),
            min_by("value", "order").alias("kept_value"),
            min_by("value", frequency_order).alias("common_value"),
            F.max("n").alias("n_common"),
        )
        .filter(col("n_values") > 1)
    )


def school_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched school names in the plans, with the closest listed name by edit distance."""
    listings = read_table(spark, data_dir, "school_listings")
    listed_names = materialize(
        listings.selectExpr("school_name AS suggestion").dropna().distinct()
    )
    unmatched = materialize(
        read_table(spark, data_dir, "admission_plans")
        .filter(col("school_name").isNotNull())
        .groupBy(strip_brackets(col("school_name")).alias("clean_name"))
        .agg(count("*").alias("n_plans"))
        .join(listed_names, col("clean_name") == col("suggestion"), "left_anti")
    )
    closest_matches = find_closest_names(unmatched.select("clean_name"), listed_names)
    return unmatched.join(closest_matches, "clean_name", "left")


def school_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group school codes into connected components, linking codes that share a name.

    A renamed school keeps its code and a recoded one keeps its name, so each group represents one
    institution across renames and mergers.
    """
    code_name_pairs = materialize(
        read_table(spark, data_dir, "admission_plans")
        .filter(col("school_code").isNotNull())
        .select("school_code", strip_brackets(col("school_name")).alias("name"))
        .distinct()
    )
    named_codes = code_name_pairs.filter(col("name") != "")
    # Linking each code to its name's minimum code gives the same components as linking all pairs.
    min_code_by_name = named_codes.groupBy("name").agg(
        F.min("school_code").alias("dst")
    )
    edges = lookup_join(named_codes, min_code_by_name, ["name"]).withColumnRenamed(
        "school_code", "src"
    )
    codes = (
        code_name_pairs.select("school_code", lit(0).alias("n_names"))
        .union(min_code_by_name.select("dst", lit(1)))
        .groupBy("school_code")
        .agg(F.sum("n_names").alias("n_names"))
        .join(connected_components(edges), col("school_code") == col("node"), "left")
        .selectExpr(
            "school_code", "coalesce(component, school_code) AS group_code", "n_names"
        )
    )
    codes = materialize(codes)
    group_counts = codes.groupBy("group_code").agg(
        count("*").alias("n_codes"), F.sum("n_names").alias("n_names")
    )
    grouped = lookup_join(codes.drop("n_names"), group_counts, ["group_code"])
    return grouped.select("school_code", "group_code", "n_codes", "n_names")


def similar_schools(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.6,
    min_majors: int = 10,
) -> DataFrame:
    """Find pairs of schools with similar sets of majors, to suggest as alternatives."""
    school_majors = (
        read_table(spark, data_dir, "admission_plans")
        .select(col("school_code").alias("set_id"), col("major_name").alias("member"))
        .dropna()
    )
    pairs = find_similar_sets(school_majors, min_similarity, min_majors)
    return pairs.withColumnsRenamed({"set_a": "school_a", "set_b": "school_b"})
