"""Customer jobs and reports over the customer rows (``shoppers``: one row per delivered line).

Each public function of ``(spark, tables_dir)`` reads the delivered tables from ``tables_dir``
and returns a lazy DataFrame; jobs that write layers do so below the session's checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import is_blank, normalize_email_value, normalize_phone
from sluice.functions.time import parse_timestamp
from sluice.operators.checks import check_chain, rejected_rows
from sluice.operators.graph import connected_components
from sluice.operators.cleanse import normalize_email, trim_strings
from sluice.operators.latest import pick_per_key
from sluice.operators.ranking import top_k_per_group
from sluice.operators.skew import own_shuffle
from sluice.plans.datasets import customers_spec
from sluice.plans.refine import RejectGateError, gate_row, refine
from sluice.session import use_utc, work_dir
from sluice.sources.layers import DatasetLayers, read_layer, write_layer
from sluice.sources.merged import UpsertRule, add_delta, compact, delta_meta, read_merged
from sluice.sources.tables import read_table

REQUIRED = ["customer_id", "first_name", "email"]


def customer_key(c: Column | str = "customer_id") -> Column:
    """Customer key: the id without U+0020 padding (' 7 ' and '7' are one customer)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def passes_required(columns=REQUIRED) -> Column:
    """True when none of the required customer columns is blank."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & ~is_blank(c)
    return ok


def shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer rows as delivered."""
    return read_table(spark, tables_dir, "shoppers")


# --------------------------------------------------------------------------- cleansing


def trim_and_normalize_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column trimmed of U+0020, then the email lower-cased; one row per input row."""
    df = shoppers(spark, tables_dir)
    cleaned = normalize_email(trim_strings(df), "email")
    return cleaned.select("landing_file", "line_no", "customer_id", "first_name", "city", "email")


def phone_postal_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers as 10 digits (country code 91 dropped) and 6-digit postal codes, flagged."""
    df = shoppers(spark, tables_dir)
    phone = normalize_phone("phone_number")
    postal = F.trim(F.col("postal_code"))
    return df.select(
        "landing_file", "line_no",
        phone.alias("phone_digits"),
        F.when(F.col("phone_number").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.length(phone) == 10).alias("phone_ok"),
        F.when(F.col("postal_code").isNull(), F.lit(None).cast("boolean"))
        .otherwise(postal.rlike(r"^[0-9]{6}$")).alias("postal_ok"),
    )


# --------------------------------------------------------------------------- refine


def _customers_root(spark: SparkSession, name: str) -> DatasetLayers:
    return DatasetLayers.under(work_dir(spark, name), "customers")


def silver_refine_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks (required, then first row per exact id by file and line), quarantine, cleansing;
    returns the silver layer as written."""
    use_utc(spark)
    layers = _customers_root(spark, "silver_refine_customers")
    refine(shoppers(spark, tables_dir), customers_spec(), layers)
    return read_layer(spark, layers.path("silver"))


def quarantine_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine layer of the customers job: raw rejected rows with their first reason."""
    use_utc(spark)
    layers = _customers_root(spark, "quarantine_customers")
    df = shoppers(spark, tables_dir)
    rejected = rejected_rows(check_chain(df, list(customers_spec().checks)))
    write_layer(rejected, layers.writable_path("quarantine"))
    return read_layer(spark, layers.path("quarantine")).select(
        "customer_id", "first_name", "email", "last_modified_date", "landing_file", "line_no", "validation_reason"
    )


def bad_record_gate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine customers behind a 5% reject gate; returns the gate's report row.

    The quarantine is written in every case and silver only when the gate passes. The report
    row comes from the run's own counts; a failed gate is the job's error, caught here so the
    row can be returned.
    """
    use_utc(spark)
    layers = _customers_root(spark, "bad_record_gate_customers")
    spec = customers_spec()
    try:
        result = refine(shoppers(spark, tables_dir), spec, layers, gate_percent=5.0)
    except RejectGateError as failed:
        result = failed.result
    return gate_row(spark, result, spec)


def silver_restart_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the customers refine, stop it between the quarantine and silver writes, rerun it, and
    return the final silver layer: exactly one run's rows."""
    use_utc(spark)
    layers = _customers_root(spark, "silver_restart_after_failure")
    df = shoppers(spark, tables_dir)
    try:
        refine(df, customers_spec(), layers, stop_after_quarantine=True)
    except InterruptedError:
        pass
    refine(df, customers_spec(), layers)
    return read_layer(spark, layers.path("silver"))


# --------------------------------------------------------------------------- current and history


CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "city", "email", "gender", "is_active", "modified_at"]


def current_customers(df: DataFrame, keep_tiebreak: bool = False) -> DataFrame:
    """One current record per customer key: the newest version by parsed last-modified time
    (NULL oldest), ties to the larger (landing_file, line_no); rows failing the required check
    take no part. One partially aggregated shuffle."""
    live = df.where(passes_required()).withColumn("modified_at", parse_timestamp("last_modified_date"))
    payload = ["first_name", "last_name", "city", "email", "gender", "is_active", "modified_at"]
    if keep_tiebreak:
        live = live.withColumn("_tie_file", F.col("landing_file")).withColumn("_tie_line", F.col("line_no"))
        payload += ["_tie_file", "_tie_line"]
    picked = pick_per_key(
        live, [customer_key().alias("customer_id")],
        [F.col("modified_at"), F.col("landing_file"), F.col("line_no")], payload, latest=True,
        count_as="version_count",
    )
    return picked.select(
        "customer_id", F.trim("first_name").alias("first_name"), F.trim("last_name").alias("last_name"),
        F.trim("city").alias("city"), normalize_email_value("email").alias("email"),
        F.trim("gender").alias("gender"), F.trim("is_active").alias("is_active"), "modified_at",
        F.col("version_count").cast("bigint"), *[c for c in picked.columns if c.startswith("_tie_")],
    )


def customer_current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold customer dimension: replaced as a whole, returned as written."""
    use_utc(spark)
    path = f"{work_dir(spark, 'customer_current_upsert')}/gold/dim_customers"
    write_layer(current_customers(shoppers(spark, tables_dir)), path)
    return read_layer(spark, path)


# Upsert rule of the current-customer table: newest version wins, ties to the later line.
CUSTOMER_UPSERT = UpsertRule(keys=["customer_id"], order=["modified_at", "_tie_file", "_tie_line"])


def merge_customer_files(spark: SparkSession, rows: DataFrame, table: str, files_per_merge: int = 250,
                         stop_after_merges: int | None = None) -> int:
    """Merge delivery files into the stored current-customer table, in file order.

    Each merge takes the next ``files_per_merge`` files not merged yet, reduces them to one row
    per customer and commits that as a delta that records its files (merge on read, see
    :mod:`sluice.sources.merged`), so a stopped run resumes with the files not yet recorded.
    The newest version per key wins exactly as if the files were merged one by one (the merge is
    associative). The run ends with a compaction. Returns the number of merges run.
    """
    done = {f for meta in delta_meta(spark, table).values() for f in meta.get("files", [])}
    names = [r[0] for r in rows.select("landing_file").distinct().orderBy("landing_file").collect()]
    pending = [n for n in names if n not in done]
    if not names:  # an empty table is a table too
        add_delta(current_customers(rows, keep_tiebreak=True).drop("version_count"), table, "no-files", {"files": []})
    runs = 0
    for start in range(0, len(pending), files_per_merge):
        if stop_after_merges is not None and runs >= stop_after_merges:
            return runs
        chunk = pending[start:start + files_per_merge]
        incoming = current_customers(rows.where(F.col("landing_file").isin(chunk)), keep_tiebreak=True)
        name = "files-" + hashlib.sha1("\n".join(chunk).encode("utf-8")).hexdigest()[:16]
        add_delta(incoming.drop("version_count"), table, name, {"files": chunk})
        runs += 1
    compact(spark, table, CUSTOMER_UPSERT)
    return runs


def customer_daily_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivery files into the current-customer table incrementally; the run is
    stopped after its first merge and resumed, as after a failure."""
    use_utc(spark)
    path = f"{work_dir(spark, 'customer_daily_merge')}/gold/current_customers"
    rows = shoppers(spark, tables_dir)
    merge_customer_files(spark, rows, path, stop_after_merges=1)
    merge_customer_files(spark, rows, path)
    return read_merged(spark, path, CUSTOMER_UPSERT).select(*CUSTOMER_COLUMNS)


def customer_history(df: DataFrame) -> DataFrame:
    """Slowly changing history: one row per distinct (key, parsed last-modified time), with the
    interval until the next version. The row with the larger (landing_file, line_no) gives a
    version's values; late deliveries take their place by time."""
    live = (
        df.where(passes_required())
        .withColumn("valid_from", parse_timestamp("last_modified_date"))
        .where(F.col("valid_from").isNotNull())
    )
    versions = pick_per_key(
        live, [customer_key().alias("customer_id"), F.col("valid_from")],
        [F.col("landing_file"), F.col("line_no")], ["city", "email", "is_active"], latest=True,
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following).select(
        "customer_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "city", normalize_email_value("email").alias("email"), F.trim("is_active").alias("is_active"),
    )


def customer_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every customer with its validity interval."""
    use_utc(spark)
    return customer_history(shoppers(spark, tables_dir))


# --------------------------------------------------------------------------- quality reports


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blanks, distinct values and length range (code points), also for an empty table.

    The table is unpivoted to (column, text value) pairs and aggregated once; distinct counts
    use Spark's two-phase distinct aggregation, combined map-side per (column, value).
    """
    cols = df.columns
    as_text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    v = F.col("value")
    profiled = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(v.isNull()).cast("bigint").alias("null_count"),
        F.count_if(v.isNotNull() & (F.trim(v) == "")).cast("bigint").alias("blank_count"),
        F.count_distinct(v).cast("bigint").alias("distinct_count"),
        F.min(F.char_length(v)).cast("int").alias("min_length"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(profiled, "column_name", "left").na.fill(
        0, ["total_rows", "null_count", "blank_count", "distinct_count"])


def column_profile_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the customer rows: NULLs, blanks, distinct values and lengths."""
    return column_profile(shoppers(spark, tables_dir))


EMAIL_SHAPE = r"^[^@]+@[^@]*$"
DOMAIN_SHAPE = r"^.+\..+$"


def email_status(df: DataFrame) -> DataFrame:
    """Classify each row's normalized email: blank, malformed, shared (valid, and used by two or
    more customer keys) or valid. Sharing counts distinct keys per email in one aggregation and
    joins the shared ones back. Blank and malformed rows, which may be many, take no part in the join."""
    email = normalize_email_value("email")
    domain = F.substring_index(email, "@", -1)
    blank = email.isNull() | (email == "")
    well_formed = email.rlike(EMAIL_SHAPE) & domain.rlike(DOMAIN_SHAPE)
    rows = df.select(
        "landing_file", "line_no", "customer_id", email.alias("email"),
        F.when(blank, "blank").when(~well_formed, "malformed").otherwise("valid").alias("_status"),
        customer_key().alias("_key"),
    )
    owners = (
        rows.where(F.col("_status") == "valid")
        .groupBy(F.col("email").alias("_e"))
        .agg(F.count_distinct("_key").alias("_owners"))
        .where(F.col("_owners") >= 2)
    )
    valid = rows.where(F.col("_status") == "valid")
    joined = valid.join(own_shuffle(owners), valid["email"] == F.col("_e"), "left").unionByName(
        rows.where(F.col("_status") != "valid"), allowMissingColumns=True)
    return joined.select(
        "landing_file", "line_no", "customer_id", "email",
        F.when((F.col("_status") == "valid") & F.col("_owners").isNotNull(), "shared")
        .otherwise(F.col("_status")).alias("email_status"),
    )


def email_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer row's normalized email classified as valid, malformed, blank or shared."""
    return email_status(shoppers(spark, tables_dir))


def review_sample(rejected: DataFrame, per_reason: int = 100, seed: int = 17,
                  identity: tuple[str, ...] = ("landing_file", "line_no")) -> DataFrame:
    """A uniform random sample of up to ``per_reason`` rejected rows per reason.

    Each row gets a seeded hash of its identity as a uniform random key; the rows with the
    smallest keys per reason are taken (a salted two-step top-k, so a reason with millions of
    rows never sorts in one task). The same seed gives the same rows.
    """
    keyed = rejected.withColumn("_rk", F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]))
    order = [F.col("_rk")] + [F.col(c) for c in identity]
    sampled = top_k_per_group(keyed, ["validation_reason"], order, per_reason, rank_col="_rank",
                              salt=F.col("_rk"))
    return sampled.drop("_rk", "_rank")


def quarantine_review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 100 randomly chosen rejected customer rows per reason, for manual review."""
    df = shoppers(spark, tables_dir)
    rejected = rejected_rows(check_chain(df, list(customers_spec().checks)))
    return review_sample(rejected).select(
        "landing_file", "line_no", "customer_id", "first_name", "email", "validation_reason"
    )


# --------------------------------------------------------------------------- identities


def identity_links(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (customer keys) and edges linking keys that share a normalized email or phone.

    For each shared value every key is linked to the smallest key holding it (a star, not all
    pairs), which keeps the edge count linear in the rows while giving the same components.
    """
    key = customer_key()
    email = normalize_email_value("email")
    phone = normalize_phone("phone_number")
    base = df.select(key.alias("key"), email.alias("email"), phone.alias("phone"))
    nodes = base.select("key").distinct()
    values = (
        base.where(F.col("email").isNotNull() & (F.col("email") != ""))
        .select("key", F.concat(F.lit("e:"), "email").alias("value"))
        .unionByName(
            base.where(F.length("phone") == 10).select("key", F.concat(F.lit("p:"), "phone").alias("value"))
        )
        .distinct()
    )
    anchors = values.groupBy("value").agg(F.min("key").alias("anchor"))
    edges = (
        values.join(own_shuffle(anchors), "value")
        .where(F.col("key") != F.col("anchor"))
        .select(F.col("key").alias("src"), F.col("anchor").alias("dst"))
        .distinct()
    )
    return nodes, edges


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of customer keys linked by a shared email or phone."""
    nodes, edges = identity_links(shoppers(spark, tables_dir))
    labels = connected_components(nodes.withColumnRenamed("key", "id"), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(own_shuffle(sizes), "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
    )


# --------------------------------------------------------------------------- fuzzy matching


def _similarity(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length, on lower-cased trimmed text; NULL if either is NULL."""
    la, lb = F.lower(F.trim(a)), F.lower(F.trim(b))
    longest = F.greatest(F.length(la), F.length(lb))
    return F.when(longest == 0, F.lit(1.0)).otherwise(1.0 - F.levenshtein(la, lb) / longest)


def _block(*parts: Column) -> Column:
    """A blocking key of several values, or NULL if any is missing: records don't meet over what neither has."""
    return F.when(F.array_contains(F.array(*[F.coalesce(p, F.lit("")) for p in parts]), ""), F.lit(None)).otherwise(F.concat_ws("|", *parts))


MATCH_THRESHOLD = 0.7


def duplicate_candidates(df: DataFrame) -> DataFrame:
    """Score pairs of customer records (newest version per key) that may be one person.

    Candidates come from blocking keys: the normalized email, the normalized phone, the sound of
    the last name with the first initial and postal code, and the full name with the city or the date of birth.
    All pairs of a block are scored: by name and address edit similarity and by equal date of birth,
    email and phone. Equal name, address and date of birth are enough for a match, so a person who has
    changed email and phone is found.
    """
    live = df.where(passes_required()).withColumn("modified_at", parse_timestamp("last_modified_date"))
    cols = ["first_name", "last_name", "address", "city", "postal_code", "email", "phone_number", "date_of_birth"]
    records = pick_per_key(live, [customer_key().alias("key")],
                           [F.col("modified_at"), F.col("landing_file"), F.col("line_no")], cols, latest=True)
    records = records.select(
        "key", F.lower(F.trim(F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")))).alias("name"),
        F.lower(F.trim("address")).alias("address"), normalize_email_value("email").alias("email"),
        normalize_phone("phone_number").alias("phone"),
        F.to_date(parse_timestamp("date_of_birth")).alias("born"),
        _block(F.soundex(F.trim("last_name")), F.lower(F.substring(F.trim("first_name"), 1, 1)), F.trim("postal_code")).alias("_b3"),
        _block(F.lower(F.trim("first_name")), F.lower(F.trim("last_name")), F.lower(F.trim("city"))).alias("_b4"),
        _block(F.lower(F.trim("first_name")), F.lower(F.trim("last_name")),
               F.to_date(parse_timestamp("date_of_birth")).cast("string")).alias("_b5"),
    ).checkpoint()
    blocks = (
        records.select("key", F.concat(F.lit("e|"), "email").alias("block")).where(F.col("email") != "")
        .unionByName(records.where(F.length("phone") == 10).select("key", F.concat(F.lit("p|"), "phone").alias("block")))
        .unionByName(records.select("key", F.concat(F.lit("s|"), "_b3").alias("block")))
        .unionByName(records.select("key", F.concat(F.lit("n|"), "_b4").alias("block")))
        .unionByName(records.select("key", F.concat(F.lit("d|"), "_b5").alias("block")))
        .where(F.col("block").isNotNull())
    )
    one, other = blocks.alias("one"), blocks.alias("other")
    pairs = one.join(other, (F.col("one.block") == F.col("other.block")) & (F.col("one.key") < F.col("other.key"))).select(
        F.col("one.key").alias("customer_id_a"), F.col("other.key").alias("customer_id_b")).distinct()
    a = records.select(*[F.col(c).alias(f"a_{c}") for c in ("key", "name", "address", "email", "phone", "born")])
    b = records.select(*[F.col(c).alias(f"b_{c}") for c in ("key", "name", "address", "email", "phone", "born")])
    scored = pairs.join(a, F.col("customer_id_a") == F.col("a_key")).join(b, F.col("customer_id_b") == F.col("b_key"))
    name_sim = F.coalesce(_similarity(F.col("a_name"), F.col("b_name")), F.lit(0.0))
    addr_sim = F.coalesce(_similarity(F.col("a_address"), F.col("b_address")), F.lit(0.0))
    email_eq = F.coalesce((F.col("a_email") == F.col("b_email")) & (F.col("a_email") != ""), F.lit(False))
    phone_eq = F.coalesce((F.col("a_phone") == F.col("b_phone")) & (F.length("a_phone") == 10), F.lit(False))
    born_eq = F.coalesce(F.col("a_born") == F.col("b_born"), F.lit(False))
    score = F.round(0.35 * name_sim + 0.25 * addr_sim + 0.2 * born_eq.cast("double") + 0.1 * email_eq.cast("double")
                    + 0.1 * phone_eq.cast("double"), 6)
    return scored.select(
        "customer_id_a", "customer_id_b", name_sim.alias("name_similarity"), addr_sim.alias("address_similarity"),
        email_eq.alias("email_match"), phone_eq.alias("phone_match"), score.alias("score"),
        (score >= MATCH_THRESHOLD).alias("is_match"),
    )


def customer_duplicate_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored candidate pairs of customer records that may be the same person."""
    return duplicate_candidates(shoppers(spark, tables_dir))
