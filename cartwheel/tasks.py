"""Runnable jobs: each function takes a session and the folder holding the tables, reads
what it needs, and returns the job's result as a DataFrame with the job's default
parameters (training cutoff 2016-04-11 unless stated).

These are the entry points a scheduler or a notebook calls; the operators they wrap take
DataFrames and parameters and can be composed freely.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.timecols import days_before, history
from cartwheel.operators import activity, audience, cadence, dimensions, events, funnel, pairwise, profile, quality, rollup, scaling, volume
from cartwheel.plans import candidates, ranking
from cartwheel.session import fresh_storage_path, path_exists, storage_path, table_files, table_version
from cartwheel.sources import ingest, tables
from cartwheel.streaming import streams

E = config.TRAIN_CUTOFF


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.actions(spark, data_dir)


def lasting_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job that goes on from its last run keeps its tables for an input folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return storage_path(spark, "out", digest, name)


def _written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write a result to a path of its own, which no later run touches, and read it back."""
    path = fresh_storage_path(df.sparkSession, "out", name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Event selections -------------------------------------------------------------------------

def action_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of [2016-03-10, 2016-04-11), repeats kept."""
    return events.action_window(_actions(spark, data_dir), "2016-03-10", E)


def target_category_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-category events of [2016-03-10, 2016-04-11)."""
    return events.target_category_actions(_actions(spark, data_dir), "2016-03-10", E)


# Volume and conversion --------------------------------------------------------------------

def type_counts_user(spark, data_dir):
    return volume.type_counts(_actions(spark, data_dir), "user", E, 7)


def type_counts_item(spark, data_dir):
    return volume.type_counts(_actions(spark, data_dir), "item", E, 7)


def type_counts_pair(spark, data_dir):
    return volume.type_counts(_actions(spark, data_dir), "pair", E, 7)


def type_flags_user(spark, data_dir):
    return volume.type_flags(_actions(spark, data_dir), "user", E)


def type_flags_item(spark, data_dir):
    return volume.type_flags(_actions(spark, data_dir), "item", E)


def type_flags_pair(spark, data_dir):
    return volume.type_presence(_actions(spark, data_dir), "pair", E, 3)


def conversion_ratios_user(spark, data_dir):
    return volume.conversion_ratios(_actions(spark, data_dir), "user", E)


def conversion_ratios_item(spark, data_dir):
    return volume.conversion_ratios(_actions(spark, data_dir), "item", E)


def days_per_conversion_user(spark, data_dir):
    return volume.days_per_conversion(_actions(spark, data_dir), "user", E)


def events_per_conversion_user(spark, data_dir):
    return volume.events_per_conversion(_actions(spark, data_dir), "user", E)


def type_mix_user(spark, data_dir):
    return volume.type_mix(_actions(spark, data_dir), "user", E)


def distinct_counterparts_user(spark, data_dir):
    return volume.distinct_counterparts(_actions(spark, data_dir), "user", E, 30)


def distinct_counterparts_item(spark, data_dir):
    return volume.distinct_counterparts(_actions(spark, data_dir), "item", E, 30)


def approx_distinct_users_item(spark, data_dir):
    return volume.approx_distinct_counterparts(_actions(spark, data_dir), "item", E, 30)


def repeat_purchase_rate_user(spark, data_dir):
    return volume.repeat_purchase_rate(_actions(spark, data_dir), "user", E)


def repeat_purchase_rate_item(spark, data_dir):
    return volume.repeat_purchase_rate(_actions(spark, data_dir), "item", E)


def returning_buyer_rate_item(spark, data_dir):
    return volume.returning_buyer_rate(_actions(spark, data_dir), E)


def cart_follow_counts_user(spark, data_dir):
    return volume.cart_follow_counts(_actions(spark, data_dir), "user", E, 7)


def click_module_mix_user(spark, data_dir):
    return volume.click_module_mix(_actions(spark, data_dir), "user", E, 3)


def click_module_mix_pair(spark, data_dir):
    return volume.click_module_mix(_actions(spark, data_dir), "pair", E, 3)


def catalogue_share_user(spark, data_dir):
    return volume.catalogue_share(_actions(spark, data_dir), tables.products(spark, data_dir), E, 14)


def category_counts_user(spark, data_dir):
    return volume.category_counts(_actions(spark, data_dir), "user", E)


def target_purchase_share_user(spark, data_dir):
    return volume.target_purchase_share(_actions(spark, data_dir), "user", E)


def brand_breadth_user(spark, data_dir):
    return volume.brand_breadth(_actions(spark, data_dir), E)


def category_breadth_user(spark, data_dir):
    return volume.category_breadth(_actions(spark, data_dir), E, 7)


def brand_depth_user(spark, data_dir):
    return volume.brand_depth(_actions(spark, data_dir), E)


# Cadence, recency, buckets and decay ------------------------------------------------------

def mean_visit_gap_user(spark, data_dir):
    return cadence.mean_visit_gap(_actions(spark, data_dir), "user", E)


def mean_visit_gap_item(spark, data_dir):
    return cadence.mean_visit_gap(_actions(spark, data_dir), "item", E)


def mean_visit_gap_by_type_user(spark, data_dir):
    return cadence.mean_visit_gap_by_type(_actions(spark, data_dir), "user", E)


def type_intensity_user(spark, data_dir):
    return cadence.type_intensity(_actions(spark, data_dir), "user", *history(E))


def type_intensity_pair(spark, data_dir):
    return cadence.type_intensity(_actions(spark, data_dir), "pair", *history(E))


def recency_by_type_user(spark, data_dir):
    return cadence.recency_by_type(_actions(spark, data_dir), "user", E)


def recency_by_type_item(spark, data_dir):
    return cadence.recency_by_type(_actions(spark, data_dir), "item", E)


def recency_by_type_pair(spark, data_dir):
    return cadence.recency_by_type(_actions(spark, data_dir), "pair", E)


def latest_bucket_counts_user(spark, data_dir):
    return cadence.latest_bucket_counts(_actions(spark, data_dir), "user", E, 1)


def active_buckets_user(spark, data_dir):
    return cadence.active_buckets(_actions(spark, data_dir), "user", E, 3)


def active_days_by_type_user(spark, data_dir):
    return cadence.active_days_by_type(_actions(spark, data_dir), "user", E, 7)


def active_day_pyramid_user(spark, data_dir):
    return cadence.active_day_pyramid(_actions(spark, data_dir), "user", E)


def purchase_histogram_user(spark, data_dir):
    return cadence.purchase_histogram(_actions(spark, data_dir), "user", E)


def lagged_bucket_counts_user(spark, data_dir):
    return cadence.lagged_bucket_counts(_actions(spark, data_dir), "user", E, 3)


def bucket_decay_score_user(spark, data_dir):
    return cadence.bucket_decay_score(_actions(spark, data_dir), "user", E, 3)


def event_decay_score_pair(spark, data_dir):
    return cadence.event_decay_score(_actions(spark, data_dir), "pair", E)


def hours_since_first_user(spark, data_dir):
    return cadence.hours_since(_actions(spark, data_dir), "user", E, "first")


def hours_since_last_user(spark, data_dir):
    return cadence.hours_since(_actions(spark, data_dir), "user", E, "last")


def active_days_user(spark, data_dir):
    return cadence.active_days(_actions(spark, data_dir), "user", E)


# Windows and pair relations ---------------------------------------------------------------

def last_day_counts_user(spark, data_dir):
    return pairwise.last_day_counts(_actions(spark, data_dir), "user", E)


def pair_share_by_type(spark, data_dir):
    return pairwise.pair_share_by_type(_actions(spark, data_dir), E)


def pair_share(spark, data_dir):
    return pairwise.pair_share(_actions(spark, data_dir), E)


def click_to_purchase_hours_user(spark, data_dir):
    return pairwise.click_to_purchase_hours(_actions(spark, data_dir), "user", E)


def click_to_purchase_hours_item(spark, data_dir):
    return pairwise.click_to_purchase_hours(_actions(spark, data_dir), "item", E)


def pre_purchase_activity_user(spark, data_dir):
    return pairwise.pre_purchase_activity(_actions(spark, data_dir), E, 3)


def open_intent_flag_pair(spark, data_dir):
    return pairwise.open_intent_flag(_actions(spark, data_dir), E)


# Dimensions -------------------------------------------------------------------------------

def dedup_products(spark, data_dir):
    return dimensions.dedup_products(tables.products(spark, data_dir))


def age_code(spark, data_dir):
    return dimensions.age_codes(tables.shoppers(spark, data_dir))


def registration_tenure(spark, data_dir):
    return dimensions.registration_tenure(tables.shoppers(spark, data_dir))


def user_one_hot(spark, data_dir):
    return dimensions.user_one_hot(tables.shoppers(spark, data_dir))


def item_one_hot(spark, data_dir):
    return dimensions.item_one_hot(tables.products(spark, data_dir))


def comment_snapshot(spark, data_dir):
    return dimensions.comment_snapshot(tables.product_comments(spark, data_dir), E)


def clean_shoppers(spark, data_dir):
    """Cleaned shopper table, written and read back."""
    return _written(dimensions.clean_shoppers(tables.shoppers(spark, data_dir)), "clean_shoppers")


def catalogue_actions(spark, data_dir):
    """The catalogue log, written partitioned by event date and read back."""
    log = dimensions.catalogue_actions(_actions(spark, data_dir), tables.products(spark, data_dir),
                                       tables.shoppers(spark, data_dir))
    columns = ["user_id", "sku_id", "time", "model_id", "type", "cate", "brand", "date"]
    ordered = log.select(*columns).repartitionByRange("date", "time").sortWithinPartitions("date", "time")
    return _written(ordered, "catalogue_actions", "date")


# Profile ----------------------------------------------------------------------------------

def _profile_inputs(spark, data_dir):
    return _actions(spark, data_dir), tables.products(spark, data_dir), tables.shoppers(spark, data_dir)


def _base(spark, data_dir):
    return profile.profile_base(*_profile_inputs(spark, data_dir), E)


def profile_counts_user(spark, data_dir):
    return profile.profile_counts(_base(spark, data_dir))


def smoothed_conversion_user(spark, data_dir):
    return profile.smoothed_conversion(_base(spark, data_dir))


def activity_span_user(spark, data_dir):
    return profile.activity_span(_base(spark, data_dir), E)


def hourly_rates_user(spark, data_dir):
    return profile.hourly_rates(_base(spark, data_dir))


def smoothed_catalogue_share_user(spark, data_dir):
    return profile.smoothed_catalogue_share(_base(spark, data_dir))


def activity_momentum_user(spark, data_dir):
    return profile.activity_momentum(_base(spark, data_dir))


def level_tenure_ratio_user(spark, data_dir):
    return profile.level_tenure_ratio(tables.shoppers(spark, data_dir))


def per_item_depth_user(spark, data_dir):
    return profile.per_item_depth(*_profile_inputs(spark, data_dir), E)


def touched_item_popularity_user(spark, data_dir):
    return profile.touched_item_popularity(*_profile_inputs(spark, data_dir), E)


def user_profile(spark, data_dir):
    return profile.user_profile(*_profile_inputs(spark, data_dir), E)


# Scaling and filling ----------------------------------------------------------------------

def min_max_scale(spark, data_dir):
    block = volume.type_counts(_actions(spark, data_dir), "user", E, 7)
    return scaling.min_max_scale(block, ["user_id"])


def rank_normalise(spark, data_dir):
    block = volume.type_counts(_actions(spark, data_dir), "user", E, 7)
    renamed = block.select("user_id", *[F.col(f"n_{n}").alias(n) for n in config.ACTION_TYPES.values()])
    return scaling.rank_normalise(renamed, ["user_id"])


def approx_rank_normalise(spark, data_dir):
    """Rank fractions of each user's activity spans, counts and rates, from quantile sketches."""
    return scaling.approx_rank_normalise(cadence.type_intensity(_actions(spark, data_dir), "user", *history(E)), ["user_id"])


def profile_drift(spark, data_dir):
    """How far the profile features of the user candidates moved between the training and the scoring cutoff."""
    sides = []
    for cutoff in (config.TRAIN_CUTOFF, config.SCORING_CUTOFF):
        profiles = profile.user_profile(*_profile_inputs(spark, data_dir), cutoff)
        features = [c for c in profiles.columns if c.startswith("prof_")]
        users = candidates.user_candidates(_actions(spark, data_dir), cutoff)
        sides.append(users.join(profiles, "user_id", "left").select(
            *[F.coalesce(c, F.lit(0)).alias(c.removeprefix("prof_")) for c in features]))
    return scaling.distribution_shift(*sides, sides[0].columns).select(
        "feature", F.col("mean_before").alias("mean_train"), F.col("mean_after").alias("mean_score"), "gap")


def fill_missing(spark, data_dir):
    actions = _actions(spark, data_dir)
    start, end = history(E)
    users = events.events_in(actions, start, end, "user_id").distinct()
    block = (users.join(volume.conversion_ratios(actions, "user", E), "user_id", "left")
             .join(cadence.recency_by_type(actions, "user", E), "user_id", "left"))
    ratio_cols = ["buy_per_browse", "buy_per_cart", "remove_per_cart", "buy_per_follow", "buy_per_click"]
    rec_cols = [f"rec_{n}" for n in config.ACTION_TYPES.values()]
    return scaling.fill_missing(block, {**{c: 0.0 for c in ratio_cols}, **{c: 30 for c in rec_cols}}) \
        .select("user_id", *ratio_cols, *rec_cols)


# Data quality -----------------------------------------------------------------------------

def validate_action_log(spark, data_dir):
    """Daily quality report, written as a table and read back."""
    report = quality.validate_action_log(_actions(spark, data_dir), tables.shoppers(spark, data_dir),
                                         tables.products(spark, data_dir))
    return _written(report, "action_log_report")


# Candidates, labels and stand-in rankings -------------------------------------------------

def pair_candidates(spark, data_dir):
    return candidates.pair_candidates(_actions(spark, data_dir), E)


def user_candidates(spark, data_dir):
    return candidates.user_candidates(_actions(spark, data_dir), E)


def candidate_variants(spark, data_dir):
    return candidates.candidate_variants(_actions(spark, data_dir), E)


def pair_labels(spark, data_dir):
    return candidates.pair_labels(_actions(spark, data_dir), E)


def user_labels(spark, data_dir):
    return candidates.user_labels(_actions(spark, data_dir), E)


def _stand_in_pair_scores(actions, cutoff):
    return ranking.decay_pair_scores(candidates.pair_candidates(actions, cutoff),
                                     cadence.event_decay_score(actions, "pair", cutoff))


def best_item_per_user(spark, data_dir):
    """Each candidate user's best catalogue item by the decay stand-in score."""
    actions = _actions(spark, data_dir)
    return ranking.best_item_per_user(_stand_in_pair_scores(actions, E), tables.products(spark, data_dir))


def rank_users(spark, data_dir):
    return ranking.rank_users(_stand_in_pair_scores(_actions(spark, data_dir), E))


def blend_scores(spark, data_dir):
    actions = _actions(spark, data_dir)
    s0, s1, s2 = ranking.stand_in_user_scores(_stand_in_pair_scores(actions, E), actions, E)
    return ranking.blend_scores(s0, s1, s2)


def _merge_inputs(spark, data_dir, cutoff=E):
    actions = _actions(spark, data_dir)
    pair_scores = _stand_in_pair_scores(actions, cutoff)
    best = ranking.best_item_per_user(pair_scores, tables.products(spark, data_dir))
    blended = ranking.blend_scores(*ranking.stand_in_user_scores(pair_scores, actions, cutoff))
    return actions, best, blended


def top_n_users(spark, data_dir):
    _, best, blended = _merge_inputs(spark, data_dir)
    return ranking.top_n_users(blended, best)


def audience_union(spark, data_dir):
    _, best, blended = _merge_inputs(spark, data_dir)
    return ranking.audience_union(ranking.top_n_users(blended, best))


def _final(spark, data_dir, cutoff=E):
    actions, best, blended = _merge_inputs(spark, data_dir, cutoff)
    return actions, ranking.final_recommendations(ranking.audience_union(ranking.top_n_users(blended, best)), best)


def final_recommendations(spark, data_dir):
    """The audience with one item each, written as CSV with a header and read back."""
    _, result = _final(spark, data_dir)
    path = fresh_storage_path(spark, "out", "final_recommendations_csv")
    result.orderBy("user_id").write.option("header", True).csv(path)
    return spark.read.schema("user_id bigint, sku_id bigint").option("header", True).csv(path)


def weighted_f_score(spark, data_dir):
    actions, result = _final(spark, data_dir)
    return ranking.weighted_f_score(result, candidates.user_labels(actions, E), candidates.pair_labels(actions, E))


def class_balance(spark, data_dir):
    from cartwheel.plans import learning
    actions = _actions(spark, data_dir)
    rows = candidates.labelled(candidates.user_candidates(actions, E), candidates.user_labels(actions, E), ["user_id"])
    return learning.class_balance(rows)


def holdout_split(spark, data_dir):
    from cartwheel.plans import learning
    actions = _actions(spark, data_dir)
    rows = candidates.labelled(candidates.user_candidates(actions, E), candidates.user_labels(actions, E), ["user_id"])
    return learning.holdout_split(rows, ["user_id"], seed=config.DEFAULT_SEED).select("user_id", "label", "holdout")


def rebalance(spark, data_dir):
    from cartwheel.plans import learning
    actions = _actions(spark, data_dir)
    rows = candidates.labelled(candidates.user_candidates(actions, E), candidates.user_labels(actions, E), ["user_id"])
    return learning.rebalance(rows, ["user_id"], seed=config.DEFAULT_SEED).select("user_id", "label")



# Deliveries -------------------------------------------------------------------------------

def ingest_action_files(spark, data_dir):
    """Load the delivered action files into a date-partitioned log with a quarantine, and
    return the loaded rows. Re-running replaces each file's rows instead of adding them."""
    root = lasting_path(spark, data_dir, "action_deliveries")
    ingest.load_action_files(tables.action_csv_lines(spark, data_dir), root)
    return ingest.delivered_rows(spark, root).select(
        "file_name", "line_no", *tables.EVENT_COLUMNS, F.col("date").cast("date").alias("date"))


def _shopper_delivery(spark, data_dir):
    """The valid lines of the delivered shopper file; it is decoded once, and rejects go to a quarantine table."""
    parsed = _written(ingest.parse_shopper_lines(tables.shopper_csv_bytes(spark, data_dir)), "shopper_delivery")
    _written(parsed.where("reason is not null").select("line_id", "reason"), "shopper_quarantine")
    return parsed.where("reason is null").drop("reason")


def ingest_shopper_file(spark, data_dir):
    """Decode and parse the delivered shopper file; rejects are written to a quarantine table."""
    return _shopper_delivery(spark, data_dir)


def upsert_shopper_profiles(spark, data_dir):
    """The shopper table after merging the delivered shopper file by user."""
    return _written(ingest.upsert_shoppers(tables.shoppers(spark, data_dir), _shopper_delivery(spark, data_dir)), "shoppers")


def consolidate_action_log(spark, data_dir):
    """The event log plus the delivered lines, one log partitioned by date and sorted by time within each date.

    Deliveries are loaded first, where a file delivered again replaces itself."""
    delivered = ingest_action_files(spark, data_dir).select(*tables.EVENT_COLUMNS)
    log = _actions(spark, data_dir).select(*tables.EVENT_COLUMNS).unionByName(delivered).withColumn("date", F.to_date("time"))
    ordered = log.repartitionByRange("date", "time").sortWithinPartitions("date", "time")
    return _written(ordered, "consolidated_log", "date")


def _stored_rollup(spark, data_dir):
    """The daily roll-up of the log, partitioned by date; it is written once for each state of the log."""
    made = rollup.daily_rollup(_actions(spark, data_dir))
    path = lasting_path(spark, data_dir, f"daily_rollup/{table_version(spark, f'{data_dir}/actions.parquet')}")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        made.repartition("date", "user_id").write.mode("overwrite").partitionBy("date").parquet(path)
    return spark.read.schema(made.schema).parquet(path).select(*made.columns)


def daily_activity_rollup(spark, data_dir):
    """The daily roll-up of the log with the delivered files added.

    A delivery only rebuilds the dates it has events of; the others are read as they are."""
    base = _stored_rollup(spark, data_dir)
    delivered = _written(rollup.daily_rollup(ingest_action_files(spark, data_dir).drop("date")), "delivered_rollup")
    dates = delivered.select("date").distinct()
    rebuilt = _written(rollup.add_to_rollup(base.join(dates, "date", "left_semi"), delivered), "daily_rollup", "date")
    return base.join(dates, "date", "left_anti").select(*rebuilt.columns).unionByName(rebuilt)


# Streams ----------------------------------------------------------------------------------

def _stream_root(spark, data_dir, name):
    """Where a stream keeps its state: a new folder when a file that it has read is gone or was written anew."""
    root = lasting_path(spark, data_dir, f"streams/{name}")
    files = table_files(spark, f"{data_dir}/actions.parquet")
    start = uuid.uuid4().hex
    if path_exists(spark, f"{root}/files/_SUCCESS"):
        read = spark.read.schema("file string, stamp string, start string").parquet(f"{root}/files").collect()
        if all(files.get(r.file) == r.stamp for r in read):
            start = read[0].start if read else start
    rows = [(file, stamp, start) for file, stamp in files.items()]
    spark.createDataFrame(rows, "file string, stamp string, start string").coalesce(1).write.mode("overwrite").parquet(f"{root}/files")
    return f"{root}/{start}"


def _run_stream(spark, data_dir, name, write):
    """Bring a stream's stored batches up to date with the log; a second run goes on where the first ended."""
    root = _stream_root(spark, data_dir, name)
    streams.run_stream(streams.read_action_stream(spark, data_dir),
                       lambda batch, batch_id: write(batch, batch_id, f"{root}/batches"), f"{root}/checkpoint")
    return f"{root}/batches"


def _reduced_stream(spark, data_dir, name, reduce):
    """What ``reduce`` makes of every batch of the streamed log."""
    path = _run_stream(spark, data_dir, name, lambda batch, batch_id, path: streams.write_batch(reduce(batch), batch_id, path))
    return streams.stored_batches(spark, path, reduce)


def streaming_user_day_counts(spark, data_dir):
    """Per-user daily type counts maintained by a stream over the log."""
    return streams.summed(_reduced_stream(spark, data_dir, "user_day_counts", streams.user_day_counts), ["user_id", "date"])


def streaming_hourly_module_clicks(spark, data_dir):
    """Hourly clicks per page module from the streamed log, rows over a day late dropped."""
    batches = _reduced_stream(spark, data_dir, "hourly_module_clicks", streams.hourly_module_clicks)
    return streams.summed(batches, ["window_start", "model_id"])


def streaming_dedup_events(spark, data_dir):
    """The streamed log with double-logged copies removed."""
    path = _run_stream(spark, data_dir, "dedup_events", streams.write_new_rows)
    return streams.stored_batches(spark, path, lambda events: events)


def streaming_abandoned_carts(spark, data_dir):
    """Cart adds that the user neither bought nor removed within a day, from the streamed log."""
    def write(batch, batch_id, path):
        streams.write_batch(streams.cart_events(batch), batch_id, f"{path}/carts")
        streams.write_batch(streams.latest_received(batch), batch_id, f"{path}/latest")

    path = _run_stream(spark, data_dir, "abandoned_carts", write)
    return streams.abandoned_carts(streams.stored_batches(spark, f"{path}/carts", streams.cart_events),
                                   streams.stored_batches(spark, f"{path}/latest", streams.latest_received))


def streaming_last_actions_user(spark, data_dir):
    """Each user's latest action of every type in the last 32 days, from the streamed log."""
    return streams.stored_last_actions(spark, _run_stream(spark, data_dir, "last_actions", streams.update_last_actions))


# Models -----------------------------------------------------------------------------------

_MODEL_TABLES = ("actions", "shoppers", "products", "product_comments")


def _model_inputs(spark, data_dir):
    """The tables that the matrices read. The log comes from its stored daily roll-up, in the order of time, so that
    each feature reads only the files of its time range."""
    log = rollup.daily_log(_stored_rollup(spark, data_dir)).repartitionByRange("time")
    return {**{name: tables.read_table(spark, data_dir, name) for name in _MODEL_TABLES}, "actions": _written(log, "daily_log")}


# Model runs of this application, by input folder and the state of its tables: the jobs that read the same trained
# model (holdout scores, loss curve, importance, scoring, the end-to-end job) share one
# training matrix and one fit instead of training again.
_RUNS: dict[tuple[str, ...], tuple[object, str]] = {}


def _prepared_inputs(spark, data_dir):
    """The tables that the models read: shoppers and products are written with one row per key first."""
    inputs = _model_inputs(spark, data_dir)
    return {**inputs, "shoppers": _written(dimensions.dedup_shoppers(inputs["shoppers"]), "prepared_shoppers"),
            "products": _written(dimensions.dedup_products(inputs["products"]), "prepared_products")}


def _run(spark, data_dir, kind, train_cutoff=config.TRAIN_CUTOFF, scoring_cutoff=config.SCORING_CUTOFF):
    from cartwheel.plans import jobs
    versions = [table_version(spark, f"{data_dir}/{name}.parquet") for name in _MODEL_TABLES]
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), kind, str(train_cutoff), *versions)
    if key not in _RUNS:
        store = fresh_storage_path(spark, "models", kind)
        cls = jobs.PairModelRun if kind == "pair" else jobs.UserModelRun
        _RUNS[key] = (cls(spark, _prepared_inputs(spark, data_dir), store, train_cutoff, scoring_cutoff), store)
    return _RUNS[key]


def _pair_run(spark, data_dir):
    return _run(spark, data_dir, "pair")


def _user_run(spark, data_dir):
    return _run(spark, data_dir, "user")


def pair_matrix(spark, data_dir):
    """The labelled pair training matrix at the training cutoff."""
    from cartwheel.plans import matrices
    i = _model_inputs(spark, data_dir)
    return matrices.pair_matrix(i["actions"], i["shoppers"], i["products"], i["product_comments"], E)


def user_matrix(spark, data_dir):
    """The labelled user training matrix (widest feature set) at the training cutoff."""
    from cartwheel.plans import matrices
    i = _model_inputs(spark, data_dir)
    return matrices.user_matrix(i["actions"], i["shoppers"], i["products"], E)


def train_pair_model(spark, data_dir):
    """Train the pair model; holdout pairs with label and predicted probability."""
    run, _ = _pair_run(spark, data_dir)
    return run.holdout_scores()


def logloss_curve(spark, data_dir):
    """Log loss per boosting round on the pair model's training and holdout rows."""
    run, _ = _pair_run(spark, data_dir)
    return run.logloss()


def feature_importance(spark, data_dir):
    """The pair model's features by importance."""
    run, _ = _pair_run(spark, data_dir)
    return run.importance()


def score_candidates(spark, data_dir):
    """Pair candidates at the scoring cutoff scored by the pair model, also written as CSV."""
    from cartwheel.plans import jobs
    run, store = _pair_run(spark, data_dir)
    scores = run.scoring_scores().checkpoint(eager=True)
    jobs.write_scores_csv(scores, f"{store}/pair_scores_csv", [F.col("score").desc(), "user_id", "sku_id"])
    return scores


def pair_model_job(spark, data_dir):
    """Train at 2016-04-11, score at 2016-04-16, keep each user's best catalogue item."""
    from cartwheel.plans import jobs
    run, store = _pair_run(spark, data_dir)
    run.logloss().write.mode("overwrite").parquet(f"{store}/logloss")
    return jobs.pair_job(run, store)


def linear_pair_baseline(spark, data_dir):
    """Pair candidates scored by a linear model trained five days earlier: the baseline that the boosted trees have to beat."""
    from cartwheel.plans import jobs
    return jobs.linear_baseline(spark, _prepared_inputs(spark, data_dir), fresh_storage_path(spark, "linear_baseline"),
                                days_before(E, config.LABEL_DAYS), E)


def train_user_models(spark, data_dir):
    """Train the three user models on one shared matrix; holdout scores of each."""
    run, _ = _user_run(spark, data_dir)
    return run.holdout_scores()


def user_model_jobs(spark, data_dir):
    """Train the three user models and score every user candidate at the scoring cutoff."""
    from cartwheel.plans import jobs
    run, store = _user_run(spark, data_dir)
    return jobs.user_jobs(run, store)


def _both_scores(spark, data_dir, store, *cutoffs):
    """Each user's best item by the pair model, and the scores of the user models."""
    from cartwheel.plans import jobs
    pair_run, user_run = (_run(spark, data_dir, kind, *cutoffs)[0] for kind in ("pair", "user"))
    return jobs.score_both(pair_run, user_run, store)


def _submission(spark, data_dir, *cutoffs):
    """Score with the pair model and the user models, and merge the scores to one item per targeted user."""
    from cartwheel.plans import jobs
    store = fresh_storage_path(spark, "submission")
    return jobs.submission(*_both_scores(spark, data_dir, store, *cutoffs), store)


def purchase_intent_submission(spark, data_dir):
    """Preparation, pair model, user models and merge, end to end at the scoring cutoff."""
    return _submission(spark, data_dir)


def backtest_submission(spark, data_dir):
    """The submission of five days earlier, with marks for users who bought and items that were right."""
    actions = _actions(spark, data_dir)
    result = _submission(spark, data_dir, days_before(E, config.LABEL_DAYS), E)
    users, pairs = candidates.user_labels(actions, E), candidates.pair_labels(actions, E)
    _written(ranking.weighted_f_score(result, users, pairs), "backtest_report")
    buyers = users.select("user_id").distinct().withColumn("label", F.lit(1))
    bought = pairs.select("user_id", "sku_id").distinct().withColumn("pred", F.lit(1))
    return (result.join(buyers, "user_id", "left").join(bought, ["user_id", "sku_id"], "left")
            .select("user_id", "sku_id", F.coalesce("label", F.lit(0)).alias("label"), F.coalesce("pred", F.lit(0)).alias("pred")))


def submission_size_curve(spark, data_dir):
    """Every length of both ranked user lists of five days earlier, marked with what users then bought."""
    best, scores = _both_scores(spark, data_dir, fresh_storage_path(spark, "size_curve"), days_before(E, config.LABEL_DAYS), E)
    actions = _actions(spark, data_dir)
    users, pairs = candidates.user_labels(actions, E), candidates.pair_labels(actions, E)
    blended = ranking.blend_scores(*[scores.where(F.col("model") == k).select("user_id", "score") for k in (0, 1, 2)])
    hit = F.coalesce(F.col("label"), F.lit(0)).alias("hit")
    ranked = (blended.join(users, "user_id", "left").select(F.lit("user").alias("list"), "user_id", F.col("blend").alias("score"), hit)
              .unionByName(best.join(pairs, ["user_id", "sku_id"], "left").select(F.lit("pair").alias("list"), "user_id", "score", hit)))
    truths = (users.agg(F.count("*").alias("truths")).withColumn("list", F.lit("user"))
              .unionByName(pairs.agg(F.count("*").alias("truths")).withColumn("list", F.lit("pair"))))
    return ranking.size_curve(ranked, truths)


def user_model_scores_at_training_cutoff(spark, data_dir):
    """Scores of the user models trained five days earlier, beside what the users then did."""
    run, _ = _run(spark, data_dir, "user", days_before(E, config.LABEL_DAYS), E)
    buyers = candidates.user_labels(_actions(spark, data_dir), E).select("user_id").distinct().withColumn("label", F.lit(1))
    return run.scoring_scores().join(buyers, "user_id", "left").select(
        "user_id", "model", F.coalesce("label", F.lit(0)).alias("label"), "score")


def pair_matrix_columns(spark, data_dir):
    """Name, type and place of every column of the pair training matrix."""
    run, _ = _pair_run(spark, data_dir)
    rows = [(place, name, kind) for place, (name, kind) in enumerate(run.training_rows.drop("holdout").dtypes, start=1)]
    return spark.createDataFrame(rows, "place int, name string, type string")


def feature_snapshot_store(spark, data_dir):
    """A per-cutoff store of the 7-day user type counts: written for 2016-04-11 and
    2016-04-16, then 2016-04-11 again, which replaces only that cutoff."""
    path = fresh_storage_path(spark, "snapshots", "type_counts_7d")
    actions = _actions(spark, data_dir)
    for cutoff in ("2016-04-11", "2016-04-16", "2016-04-11"):
        block = volume.type_counts(actions, "user", cutoff, 7).withColumn("cutoff", F.lit(cutoff).cast("date"))
        ingest.write_replacing(block, path, ["cutoff"])
    stored = spark.read.parquet(path)
    return stored.select(F.col("cutoff").cast("date").alias("cutoff"), "user_id",
                         *[f"n_{n}" for n in config.ACTION_TYPES.values()])


# The same features at the other grains they are defined for -------------------------------

def days_per_conversion_item(spark, data_dir):
    return volume.days_per_conversion(_actions(spark, data_dir), "item", E)


def events_per_conversion_item(spark, data_dir):
    return volume.events_per_conversion(_actions(spark, data_dir), "item", E)


def type_mix_item(spark, data_dir):
    return volume.type_mix(_actions(spark, data_dir), "item", E)


def cart_follow_counts_item(spark, data_dir):
    return volume.cart_follow_counts(_actions(spark, data_dir), "item", E, 7)


def click_module_mix_item(spark, data_dir):
    return volume.click_module_mix(_actions(spark, data_dir), "item", E, 3)


def mean_visit_gap_by_type_item(spark, data_dir):
    return cadence.mean_visit_gap_by_type(_actions(spark, data_dir), "item", E)


def type_intensity_item(spark, data_dir):
    return cadence.type_intensity(_actions(spark, data_dir), "item", *history(E))


def latest_bucket_counts_item(spark, data_dir):
    return cadence.latest_bucket_counts(_actions(spark, data_dir), "item", E, 1)


def latest_bucket_counts_pair(spark, data_dir):
    return cadence.latest_bucket_counts(_actions(spark, data_dir), "pair", E, 1)


def active_buckets_item(spark, data_dir):
    return cadence.active_buckets(_actions(spark, data_dir), "item", E, 3)


def active_buckets_pair(spark, data_dir):
    return cadence.active_buckets(_actions(spark, data_dir), "pair", E, 3)


def purchase_histogram_item(spark, data_dir):
    return cadence.purchase_histogram(_actions(spark, data_dir), "item", E)


def purchase_histogram_pair(spark, data_dir):
    return cadence.purchase_histogram(_actions(spark, data_dir), "pair", E)


def bucket_decay_score_item(spark, data_dir):
    return cadence.bucket_decay_score(_actions(spark, data_dir), "item", E, 3)


def last_day_counts_item(spark, data_dir):
    return pairwise.last_day_counts(_actions(spark, data_dir), "item", E)


def lagged_bucket_counts_item(spark, data_dir):
    return cadence.lagged_bucket_counts(_actions(spark, data_dir), "item", E, 3)


def last_day_counts_pair(spark, data_dir):
    return pairwise.last_day_counts(_actions(spark, data_dir), "pair", E)


def active_day_pyramid_item(spark, data_dir):
    return cadence.active_day_pyramid(_actions(spark, data_dir), "item", E, window=history)


def active_day_pyramid_pair(spark, data_dir):
    return cadence.active_day_pyramid(_actions(spark, data_dir), "pair", E)


def type_counts_multi_window_user(spark, data_dir):
    """Type counts over all look-backs of the models, in one row per user."""
    from cartwheel.plans import matrices
    return matrices.multi_type_counts(_actions(spark, data_dir), "user", E).fillna(0)


# Visits and related items -------------------------------------------------------------------

def user_sessions(spark, data_dir):
    return audience.user_sessions(_actions(spark, data_dir))


def related_items(spark, data_dir):
    return audience.related_items(_actions(spark, data_dir), tables.products(spark, data_dir), E)


def item_recommendations(spark, data_dir):
    """Ten catalogue items for every user candidate."""
    actions = _actions(spark, data_dir)
    return audience.recommend_items(actions, tables.products(spark, data_dir), candidates.user_candidates(actions, E), E)


# Stored activity, funnels and reach ---------------------------------------------------------

def user_activity_calendar(spark, data_dir):
    """The days on which each user was active, by category and type, written as a table."""
    return _written(activity.activity_calendar(_actions(spark, data_dir)), "activity_calendar")


def item_reach_trend(spark, data_dir):
    """Distinct users of each item over the last 1, 7 and 28 days, day by day; the daily summaries are written first."""
    return activity.reach_trend(_written(activity.daily_reach(_actions(spark, data_dir)), "daily_reach"))


def cart_to_purchase_funnel(spark, data_dir):
    return funnel.cart_to_purchase_funnel(_actions(spark, data_dir))


def purchase_click_attribution(spark, data_dir):
    """Each purchase with the page module of the last click before it; purchases per module are written as a table."""
    credited = _written(funnel.purchase_click_attribution(_actions(spark, data_dir)), "credited_purchases")
    _written(credited.groupBy("model_id").agg(F.count(F.lit(1)).alias("purchases")), "purchases_by_module")
    return credited
