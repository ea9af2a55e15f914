"""Product catalogue and category tree: refine jobs, gold product dimension, price parsing,
category paths and roll-ups, and root-category imputation for uncategorised products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import parse_decimal
from sluice.functions.values import BOOLEAN_WORDS, parse_boolean_word
from sluice.operators.cleanse import cleanse_chain
from sluice.operators.tree import walk_to_root
from sluice.plans.datasets import categories_spec, products_spec
from sluice.plans.refine import refine
from sluice.session import use_utc, work_dir
from sluice.sources.layers import DatasetLayers, layer_overwrite, layer_scan, read_layer, write_layer
from sluice.sources.tables import read_table


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalogue as delivered."""
    return read_table(spark, tables_dir, "catalog_products")


def categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category list as delivered."""
    return read_table(spark, tables_dir, "product_categories")


def silver_refine_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the catalogue into the silver products layer; returns it as written."""
    use_utc(spark)
    layers = DatasetLayers.under(work_dir(spark, "silver_refine_products"), "products")
    refine(catalog(spark, tables_dir), products_spec(), layers)
    return read_layer(spark, layers.path("silver"))


def silver_refine_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the category list into the silver categories layer; returns it as written."""
    use_utc(spark)
    layers = DatasetLayers.under(work_dir(spark, "silver_refine_categories"), "categories")
    refine(categories(spark, tables_dir), categories_spec(), layers)
    return read_layer(spark, layers.path("silver"))


PRODUCT_STEPS = [
    {"type": "trim"},
    {"type": "date_normalizer", "columns": ["listing_date", "last_modified_date"]},
    {"type": "standardization", "mappings": {"is_active": BOOLEAN_WORDS}},
]


def cleanse_chain_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim, parse the two dates and unify is_active spellings, as a declared step list."""
    use_utc(spark)
    df = cleanse_chain(catalog(spark, tables_dir), PRODUCT_STEPS)
    return df.select("product_id", "product_name", "brand", "price", "listing_date", "last_modified_date",
                     "is_active")


def layer_overwrite_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue to the products silver layer, overwrite it with the active products,
    and read the layer back: only the second write is visible."""
    root = work_dir(spark, "layer_overwrite_roundtrip")
    products = DatasetLayers.under(root, "products", source=f"{tables_dir.rstrip('/')}/catalog_products.parquet")
    df = catalog(spark, tables_dir)
    layer_overwrite(df, products, "silver")
    layer_overwrite(df.where(F.col("is_active") == "true"), products, "silver")
    return layer_scan(spark, products, "silver")


def price_status(df: DataFrame) -> DataFrame:
    """Parse price text (padding and commas removed, digits with an optional fraction) and
    classify it: ok (above 0), missing (NULL or empty) or unreadable."""
    value = parse_decimal("price", 14, 2, allow_negative=False)
    missing = F.col("price").isNull() | (F.trim("price") == "")
    return df.withColumn("price_value", value).withColumn(
        "price_status",
        F.when(F.col("price_value").isNotNull() & (F.col("price_value") > 0), "ok")
        .when(missing, "missing").otherwise("unreadable"),
    )


def product_price_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed prices per product; products whose price is not ok go to a quarantine layer."""
    parsed = price_status(catalog(spark, tables_dir)).select("product_id", "price", "price_value", "price_status")
    path = f"{work_dir(spark, 'product_price_parse')}/quarantine/products_price"
    write_layer(parsed.where(F.col("price_status") != "ok"), path)
    return parsed


# --------------------------------------------------------------------------- category tree


def category_tree(cats: DataFrame) -> DataFrame:
    """Root, depth, name path and ancestors of every category (see :func:`walk_to_root`)."""
    return walk_to_root(cats, "category_id", "parent_category_id", "category_name")


def category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root, depth, name path and dangling-parent flag of every category."""
    tree = category_tree(categories(spark, tables_dir))
    return tree.select(F.col("id").alias("category_id"), "root_id", "depth", "path", "dangling_parent")


def dim_categories(cats: DataFrame) -> DataFrame:
    """The category dimension: trimmed name, parent as delivered, root, depth and path of every category."""
    tree = category_tree(cats).select(F.col("id").alias("category_id"), F.col("root_id").alias("root_category_id"), "depth", "path")
    names = cats.select(F.col("category_id").alias("root_category_id"), F.trim("category_name").alias("root_category_name"))
    own = cats.select("category_id", F.trim("category_name").alias("category_name"), "parent_category_id")
    return own.join(tree, "category_id", "left").join(names, "root_category_id", "left").select(
        "category_id", "category_name", "parent_category_id", "root_category_id", "root_category_name", "depth", "path")


def dim_categories_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold category dimension: replaced as a whole, returned as written."""
    path = f"{work_dir(spark, 'dim_categories_gold')}/gold/dim_categories"
    write_layer(dim_categories(categories(spark, tables_dir)), path)
    return read_layer(spark, path)


def category_names(cats: DataFrame) -> DataFrame:
    """category_id with its trimmed name and its root's trimmed name."""
    tree = category_tree(cats)
    names = cats.select(F.col("category_id").alias("_rid"), F.trim("category_name").alias("root_category_name"))
    own = cats.select("category_id", F.trim("category_name").alias("category_name"))
    return (
        own.join(tree.select(F.col("id").alias("category_id"), "root_id"), "category_id", "left")
        .join(names, F.col("root_id") == F.col("_rid"), "left")
        .select("category_id", "category_name", "root_category_name")
    )


def products_dimension(products: DataFrame, cats: DataFrame) -> DataFrame:
    """Cleaned catalogue rows with parsed price and their category and root category names."""
    named = category_names(cats)
    return products.join(named, "category_id", "left").select(
        "product_id", F.trim("product_name").alias("product_name"),
        F.upper(F.trim("brand")).alias("brand"),
        parse_decimal("price", 14, 2).alias("price"),
        "category_id", "category_name", "root_category_name",
        parse_boolean_word("is_active").alias("is_active"),
    )


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension (see :func:`products_dimension`) over the delivered tables."""
    return products_dimension(catalog(spark, tables_dir), categories(spark, tables_dir))


def dim_products_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold product dimension: replaced as a whole, returned as written."""
    path = f"{work_dir(spark, 'dim_products_gold')}/gold/dim_products"
    write_layer(dim_products(spark, tables_dir), path)
    return read_layer(spark, path)


# --------------------------------------------------------------------------- imputation


def root_category_model(labelled: DataFrame):
    """Multinomial logistic regression over the words of the product name (letters only,
    lower-cased, so case, padding and model numbers do not matter), trained with Spark ML's
    distributed L-BFGS until it converges; returns the fitted pipeline. Regularisation keeps brand and model words,
    which occur in every category, from outweighing the category noun."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StringIndexer

    stages = [
        StringIndexer(inputCol="label_name", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
        CountVectorizer(inputCol="words", outputCol="features", binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(labelled)


def impute_root_category(products: DataFrame, cats: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Predict each product's root category name from its name (the brand is its first word).

    Labels are the root names of products whose category exists; products whose id is a
    multiple of ``holdout_modulus`` are held out of training so the prediction can be scored
    on them. ``labelled`` marks products that have a label. Without any to learn from, nothing is predicted.
    """
    from pyspark.ml.feature import IndexToString

    named = category_names(cats).select("category_id", F.col("root_category_name").alias("label_name"))
    text = F.lower(F.trim("product_name"))
    rows = products.join(named, "category_id", "left").select("product_id", "label_name", text.alias("text"))
    train = rows.where(F.col("label_name").isNotNull() & (F.col("product_id") % holdout_modulus != 0))
    if train.isEmpty():
        return rows.select("product_id", F.lit(None).cast("string").alias("predicted_root"), F.col("label_name").isNotNull().alias("labelled"))
    model = root_category_model(train)
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("label_name", F.coalesce("label_name", F.lit(labels[0]))))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_root", labels=labels)
    out = to_name.transform(scored)
    return out.join(rows.select("product_id", F.col("label_name").alias("_true")), "product_id").select(
        "product_id", "predicted_root", F.col("_true").isNotNull().alias("labelled")
    )


def product_category_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted root category of every product, with whether it has a known one."""
    return impute_root_category(catalog(spark, tables_dir), categories(spark, tables_dir))
