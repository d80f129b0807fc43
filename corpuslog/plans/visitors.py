"""How clients use the site over time, from the stored access log."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.functions.weblog import request_day, request_epoch_seconds, request_path
from corpuslog.operators.weblog import LINE_KEY, distinct_lines, matching_log
from corpuslog.plans.weblog import DATED_REQUESTS_DUCKDB
from corpuslog.sources.tables import access_lines

VISIT_GAP_SECONDS = 30 * 60


def _by_half_hour(log: DataFrame, *cols: Column | str) -> DataFrame:
    """Requests with a real time, each once, with the half-hour of the clock they fall in: the line key, ``ip, at, slot`` and ``cols``.

    Copies of a line agree in client and time. So one shuffle by client and
    half-hour is enough to drop repeats and to group by the two afterwards."""
    timed = log.select(*LINE_KEY, "ip", request_epoch_seconds("request_time").alias("at"), *cols).where("at IS NOT NULL")
    slots = timed.withColumn("slot", F.floor(F.col("at") / VISIT_GAP_SECONDS)).repartition("ip", "slot")
    return distinct_lines(slots, *[c for c in slots.columns if c not in LINE_KEY])


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each client: its requests up to a pause of over 30 minutes.

    Requests within one half-hour of the clock never lie further apart than
    that, so they are first combined per client and half-hour. Only these
    sums, at most 48 a day, are put in order per client, however many requests
    it makes.
    """
    log = matching_log(access_lines(spark, data_dir))
    requests = _by_half_hour(log, "bytes", "request")
    line = F.struct("at", *LINE_KEY, "request")
    spans = requests.groupBy("ip", "slot").agg(
        F.min(line).alias("first"), F.max(line).alias("last"), F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    # Half-hours don't overlap, so from here on the time alone puts them in order.
    first, last = (F.struct(f"{x}.at", f"{x}.request").alias(x) for x in ("first", "last"))
    spans = spans.select("ip", "slot", first, last, "requests", "bytes")
    by_time = Window.partitionBy("ip").orderBy("slot")
    pause = F.col("first.at") - F.lag("last.at").over(by_time)
    visits = spans.withColumn("starts", F.when(pause <= VISIT_GAP_SECONDS, 0).otherwise(1)).withColumn("visit", F.sum("starts").over(by_time))
    return visits.groupBy("ip", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
    ).select(
        "ip", F.timestamp_seconds("first.at").alias("visit_start"), F.timestamp_seconds("last.at").alias("visit_end"), "requests",
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes_total"),
        F.col("first.request").alias("entry_request"), F.col("last.request").alias("exit_request"))


def _timed_requests(spark: SparkSession, data_dir: str, together: bool = False) -> DataFrame:
    """Requests with a real time, each once, with the half-hour of the clock they fall in.

    ``together`` brings those of a client's half-hour to one task while repeats
    are dropped. That saves a shuffle if they are grouped next, but takes more
    memory where sorts and joins follow in the same task."""
    log = matching_log(access_lines(spark, data_dir))
    if together:
        return _by_half_hour(log, "status", request_path("request").alias("path"))
    timed = distinct_lines(log, "ip", request_epoch_seconds("request_time").alias("at"), "status", request_path("request").alias("path"))
    return timed.where("at IS NOT NULL").withColumn("slot", F.floor(F.col("at") / VISIT_GAP_SECONDS))


def _visits_of_slots(requests: DataFrame, *sums: Column) -> DataFrame:
    """The number of the visit that each client's half-hour belongs to: ``(ip, slot, visit)``, and ``sums`` over its requests.

    Requests of one half-hour are never further apart than a visit allows, so
    a half-hour lies within one visit."""
    spans = requests.groupBy("ip", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"), *sums)
    by_time = Window.partitionBy("ip").orderBy("slot")
    starts = F.when(F.col("first") - F.lag("last").over(by_time) <= VISIT_GAP_SECONDS, 0).otherwise(1)
    return spans.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(by_time)).drop("first", "last", "starts")


def missing_page_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each missing page, how often it was asked for and where its visitors got to next.

    A miss lands on the first page that the same visit is served afterwards.
    Landings are looked for within the half-hour first; what is left takes the
    first page served in the next half-hour of the visit that has one. So no
    client's requests are ever put in order as a whole.
    """
    requests = _timed_requests(spark, data_dir)
    slots = _visits_of_slots(requests)
    pages = requests.where("path IS NOT NULL")
    place = F.struct("at", *LINE_KEY)
    served = F.col("status").between(200, 299)
    # In reverse order, the last page served so far is the next one.
    later = Window.partitionBy("ip", "slot").orderBy(place.desc()).rowsBetween(Window.unboundedPreceding, -1)
    misses = pages.withColumn("next", F.last(F.when(served, F.col("path")), ignorenulls=True).over(later)).where("status = 404")
    firsts = pages.where(served).groupBy("ip", "slot").agg(F.min(F.struct("at", *LINE_KEY, "path")).alias("first"))
    later = Window.partitionBy("ip", "visit").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.join(firsts, ["ip", "slot"], "left").select("ip", "slot", F.last("first.path", ignorenulls=True).over(later).alias("later"))
    landings = (misses.join(slots, ["ip", "slot"]).groupBy("path", F.coalesce("next", "later").alias("landing")).agg(F.count("*").alias("n")))
    n = F.col("n")
    landed = F.col("landing").isNotNull()
    return landings.groupBy("path").agg(
        F.sum("n").alias("misses"), F.coalesce(F.sum(F.when(landed, n)), F.lit(0).cast("long")).alias("landed"),
        F.min(F.when(landed, F.struct((-n).alias("n"), "landing"))).alias("most"),
    ).select("path", "misses", "landed", F.col("most.landing").alias("redirect_to"), F.coalesce(-F.col("most.n"), F.lit(0).cast("long")).alias("redirect_misses"))


def _page_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests of visits with several, by visit and place in it: ``(visit, at, client, page, id)``, numbered by long integers.

    The place is counted within each half-hour and then shifted by the visit's
    earlier ones. A client is named by the first half-hour of its visits with
    several pages. Most visits ask for one page only; they are left out before
    any request is put in order. The requests are kept on disk as they were
    dealt out, so only the half-hours of visits move to them."""
    requests = _timed_requests(spark, data_dir, together=True).select("ip", "slot", "at", *LINE_KEY, "path").persist(StorageLevel.DISK_ONLY)
    visit = Window.partitionBy("ip", "visit")
    before = F.sum("size").over(visit.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    order = Window.partitionBy("ip", "slot").orderBy("at", *LINE_KEY)
    try:
        slots = (_visits_of_slots(requests, F.count("path").alias("size")).withColumn("pages", F.sum("size").over(visit)).where("pages > 1")
                 .withColumn("before", F.coalesce(before, F.lit(0))).withColumn("number", F.monotonically_increasing_id()).checkpoint())
        slots = slots.select("ip", "slot", "before", F.min("number").over(visit).alias("visit"), F.min("number").over(Window.partitionBy("ip")).alias("client"))
        return (requests.where("path IS NOT NULL").join(slots, ["ip", "slot"]).withColumn("place", F.row_number().over(order))
                .select("visit", (F.col("before") + F.col("place")).alias("at"), "client", F.col("path").alias("page"))
                .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    finally:
        requests.unpersist()


def frequent_page_sequences(spark: SparkSession, data_dir: str, min_visits: int = 2) -> DataFrame:
    """Pages that at least ``min_visits`` visits request directly one after the other.

    Sequences grow by one page a turn: two that overlap in all but their ends
    form a longer one, which can be frequent only if both are. A sequence is
    known by the request that first begins it, so turns exchange numbers and no
    texts. One whose visits all hold a longer one too is left out. There are as
    many turns as the longest sequence has pages.
    """
    places = _page_places(spark, data_dir)

    def frequent(found: DataFrame, *keys: str) -> DataFrame:
        per_visit = found.groupBy(*keys, "client", "visit").agg(F.min("id").alias("id"))
        per_client = per_visit.groupBy(*keys, "client").agg(F.count("*").alias("visits"), F.min("id").alias("id"))
        return per_client.groupBy(*keys).agg(F.sum("visits").alias("visits"), F.count("*").alias("clients"), F.min("id").alias("sequence")).where(
            F.col("visits") >= min_visits)

    single = frequent(places, "page").checkpoint()
    begun = places.join(single, "page").select("visit", "at", "client", "id", "sequence").checkpoint()
    known = single.select("sequence", F.array("page").alias("pages"), "visits", "clients")
    results, length = [known.limit(0)], 1
    while True:
        following = begun.select("visit", (F.col("at") - 1).alias("at"), F.col("sequence").alias("tail"))
        longer = begun.withColumnRenamed("sequence", "head").join(following, ["visit", "at"])
        counted = frequent(longer, "head", "tail").checkpoint()
        if length > 1:
            ends = counted.select(F.explode(F.array("head", "tail")).alias("sequence"), "visits").distinct()
            results.append(known.join(ends, ["sequence", "visits"], "left_anti"))
        if counted.isEmpty():
            break
        length += 1
        begun = longer.join(counted.select("head", "tail", "sequence"), ["head", "tail"]).select("visit", "at", "client", "id", "sequence").checkpoint()
        heads, tails = known.select(F.col("sequence").alias("head"), "pages"), known.select(F.col("sequence").alias("tail"), F.element_at("pages", -1).alias("last"))
        known = counted.join(heads, "head").join(tails, "tail").select(
            "sequence", F.concat("pages", F.array("last")).alias("pages"), "visits", "clients").checkpoint()
    return reduce(DataFrame.unionByName, results).select("pages", "visits", "clients")


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients by the month they first appear, and how many of them have a
    request in each later month."""
    log = matching_log(access_lines(spark, data_dir))
    seen = log.select("ip", F.trunc(request_day("request_time"), "month").alias("month")).where("month IS NOT NULL")
    clients = seen.groupBy("ip").agg(F.collect_set("month").alias("months"))
    counts = (clients.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
              .groupBy("first_month", "month").agg(F.count("*").alias("clients")))
    # One row per pair of months is left.
    return counts.withColumn("first_clients", F.max(F.when(F.col("month") == F.col("first_month"), F.col("clients"))).over(Window.partitionBy("first_month")))


# DuckDB statement of what ``client_retention`` returns; the tests compare both.
CLIENT_RETENTION_DUCKDB = (
    f"WITH m AS (SELECT DISTINCT ip, date_trunc('month', day)::DATE AS month FROM ({DATED_REQUESTS_DUCKDB}) WHERE day IS NOT NULL), "
    "f AS (SELECT ip, min(month) AS first_month FROM m GROUP BY ip), "
    "n AS (SELECT first_month, count(*)::BIGINT AS first_clients FROM f GROUP BY first_month) "
    "SELECT first_month, month, count(*)::BIGINT AS clients, any_value(first_clients) AS first_clients "
    "FROM m JOIN f USING (ip) JOIN n USING (first_month) GROUP BY first_month, month"
)
