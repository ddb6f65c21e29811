"""What the records of an invoice or clerk say over time: changed content, misspelt numbers, shifts, open debts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.epochs import epoch_long, millis_to_timestamp
from tillflow.functions.money import CENTS
from tillflow.operators.sketches import local_day
from tillflow.schemas import BASKET_COLUMNS


def content_changes(records: DataFrame) -> DataFrame:
    """Invoices whose records differ in more than their record time, with the columns that changed.

    Every column is compared by a digest of its exact value, so an invoice that was sent
    many times costs a few small numbers per task.
    """
    columns = [c for c in BASKET_COLUMNS if c != "invoice_number"]

    def digest(*names: str) -> Column:
        # JSON with its nulls kept tells null from empty text.
        return F.sha2(F.to_json(F.struct(*names), {"ignoreNullFields": "false"}), 256)

    rows = records.where("invoice_number is not null").select(
        "invoice_number", "record_ts", digest(*columns).alias("_all"), *[digest(c).alias(c) for c in columns]
    )
    # Equal rows first, so that the distinct contents below are few.
    contents = rows.groupBy("invoice_number", "_all").agg(
        F.count("*").alias("copies"), F.min("record_ts").alias("first"), F.max("record_ts").alias("last"),
        *[F.first(c).alias(c) for c in columns],
    )
    changed = F.filter(F.array(*[F.when(F.min(c) != F.max(c), c) for c in columns]), lambda name: name.isNotNull())
    return (
        contents.groupBy("invoice_number")
        .agg(
            F.sum("copies").alias("copies"), F.count("*").alias("versions"), F.min("first").alias("first_record_ts"),
            F.max("last").alias("last_record_ts"), changed.alias("changed_columns"),
        )
        .where("versions > 1")
    )


def _plain(invoice: Column) -> Column:
    """An invoice number without outer spaces and with small letters for A-Z."""
    return F.translate(F.btrim(invoice, F.lit(" ")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def relinked_payments(baskets: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments without a basket of exactly their invoice number, and the baskets whose number differs only
    in case or outer spaces."""
    invoices = baskets.select(F.col("invoice_number").alias("basket_invoice")).where("basket_invoice is not null").distinct()
    rows = payments.select("invoice_number", "fin_transaction_id", "paid", "record_ts")
    # Payments without a number match nothing; kept out of the joins, they don't meet in one task.
    nameless = rows.where("invoice_number is null").withColumn("basket_invoice", F.lit(None).cast("string"))
    missed = rows.join(invoices, F.col("invoice_number") == F.col("basket_invoice"), "left_anti")
    known = invoices.withColumn("plain", _plain(F.col("basket_invoice"))).where("plain <> ''")
    linked = missed.withColumn("plain", _plain(F.col("invoice_number"))).join(known, "plain", "left").drop("plain")
    return linked.where("invoice_number is not null").unionByName(nameless)


def clerk_shifts(baskets: DataFrame, max_gap: str = "2 hours") -> DataFrame:
    """The shifts of each clerk over all stores: runs of sales that follow each other within ``max_gap``."""
    ms = epoch_long("sale_timestamp_epoc")
    sales = baskets.select(
        "invoice_number", F.col("clerk.id").alias("clerk_id"), F.col("store.id").alias("store_id"), millis_to_timestamp(ms).alias("sold")
    ).where("clerk_id is not null and sold is not null")
    # One row per clerk and moment is enough to find the gaps.
    moments = sales.distinct().groupBy("clerk_id", "sold").agg(F.count("*").alias("sales"), F.collect_set("store_id").alias("stores"))
    moments = moments.withColumn("day", F.date_trunc("day", "sold"))

    # Shifts are numbered within each day, after those of the days before.
    within = Window.partitionBy("clerk_id", "day").orderBy("sold")
    days = Window.partitionBy("clerk_id").orderBy("day")
    ends = moments.groupBy("clerk_id", "day").agg(F.max("sold").alias("end")).select("clerk_id", "day", F.lag("end").over(days).alias("before"))
    previous = F.coalesce(F.lag("sold").over(within), F.col("before"))
    new = F.coalesce(F.col("sold") >= previous + F.expr(f"interval {max_gap}"), F.lit(True)).cast("int")
    numbered = moments.join(ends, ["clerk_id", "day"]).withColumn("new", new).withColumn("number", F.sum("new").over(within))
    parts = numbered.groupBy("clerk_id", "day", "number").agg(
        F.min("sold").alias("start"), F.max("sold").alias("end"), F.sum("sales").alias("sales"), F.sum("new").alias("new"),
        F.array_distinct(F.flatten(F.collect_list("stores"))).alias("stores"),
    )
    shift = F.sum("new").over(Window.partitionBy("clerk_id").orderBy("day", "number"))
    return (
        parts.withColumn("shift", shift)
        .groupBy("clerk_id", "shift")
        .agg(
            F.min("start").alias("shift_start"), F.max("end").alias("shift_end"), F.sum("sales").alias("sales"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("stores")))).alias("stores"),
        )
        .drop("shift")
    )


def settlement_ageing(baskets: DataFrame, payments: DataFrame) -> DataFrame:
    """What each store was owed at the end of each of its trading days, by the age of the sale.

    An invoice is a debt from its sale day until its payments cover it. Each change of
    what is owed on it is a step on one day, and lasts until the next; steps within the
    first week also change their age group on the first and the seventh day after the
    sale. So the state of a store on any day is a running sum over steps, and neither
    invoices nor days are multiplied.
    """

    def day(text: str) -> Column:
        return local_day(F.coalesce(epoch_long(text), F.unix_millis("record_ts")))

    ms = F.coalesce(epoch_long("sale_timestamp_epoc"), F.unix_millis("record_ts"))

    def last(value: Column) -> Column:
        return F.struct(value.isNull(), value)

    first = F.min_by(
        F.struct(F.col("store.id").alias("store_id"), F.col("total").cast(CENTS).alias("total"), local_day(ms).alias("sold")),
        F.struct("record_ts", last(F.col("total")), last(F.col("store.id")), last(ms)),
    )
    invoices = baskets.where("invoice_number is not null").groupBy("invoice_number").agg(first.alias("sale")).select("invoice_number", "sale.*")
    own = ["invoice_number", "pay_datetime_ltz", "pay_timestamp_epoc", "paid", "fin_transaction_id"]
    paid = payments.where("invoice_number is not null").groupBy(*own).agg(F.min("record_ts").alias("record_ts"))
    paid = paid.select("invoice_number", day("pay_timestamp_epoc").alias("day"), (-F.col("paid").cast(CENTS)).alias("amount"))

    # What is owed after each day on which it changed; payments before the sale count from the sale on.
    known = invoices.select("invoice_number", "store_id", "sold")
    changes = invoices.select("invoice_number", "store_id", "sold", F.col("sold").alias("day"), F.col("total").alias("amount")).unionByName(
        known.join(paid, "invoice_number").select("invoice_number", "store_id", "sold", F.greatest("day", "sold").alias("day"), "amount")
    )
    daily = changes.groupBy("invoice_number", "store_id", "sold", "day").agg(F.sum("amount").alias("amount"))
    over = Window.partitionBy("invoice_number").orderBy("day")
    owed = daily.select(
        "store_id", "sold", "day", F.lead("day").over(over).alias("until"), F.sum("amount").over(over).alias("owed")
    ).where("owed > 0")

    # Each stretch of a debt counts in an age group from one day to another.
    ages = {"owed_same_day": (0, 1), "owed_under_week": (1, 7), "owed_older": (7, None)}

    def stretch(name: str, start: int, end: int | None) -> Column:
        begins = F.greatest("day", F.date_add("sold", start))
        ends = F.least("until", F.date_add("sold", end)) if end else F.col("until")
        return F.struct(F.lit(name).alias("age"), begins.alias("begins"), ends.alias("ends"))

    parts = owed.select("store_id", "owed", F.explode(F.array(*[stretch(n, *days) for n, days in ages.items()])).alias("part"))
    parts = parts.where("part.ends is null or part.begins < part.ends")
    steps = parts.select("store_id", "part.age", F.col("part.begins").alias("local_day"), F.lit(1).alias("n"), "owed").unionByName(
        parts.where("part.ends is not null").select(
            "store_id", "part.age", F.col("part.ends").alias("local_day"), F.lit(-1).alias("n"), (-F.col("owed")).alias("owed")
        )
    )
    sums = [F.sum(F.when(F.col("age") == name, F.col("owed")).otherwise(0)).alias(name) for name in ages]
    per_day = steps.groupBy("store_id", "local_day").agg(F.sum("n").alias("open_invoices"), *sums)

    # All days on which any store sold, from each store's first on.
    days = invoices.select("sold").distinct().agg(F.collect_list("sold").alias("days"), F.lit(1).alias("all"))
    stores = invoices.groupBy("store_id").agg(F.min("sold").alias("opened"), F.lit(1).alias("all"))
    grid = stores.join(days, "all").select("store_id", "opened", F.explode("days").alias("local_day"), F.lit(True).alias("shown"))
    grid = grid.where("local_day >= opened").drop("opened")
    rows = grid.unionByName(per_day, allowMissingColumns=True)
    measures = ["open_invoices", *ages]
    merged = rows.groupBy("store_id", "local_day").agg(F.max("shown").alias("shown"), *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in measures])
    until = Window.partitionBy("store_id").orderBy("local_day")
    return merged.select("store_id", "local_day", "shown", *[F.sum(c).over(until).alias(c) for c in measures]).where("shown").select(
        "store_id", "local_day", "open_invoices", *[F.col(c).cast("double").alias(c) for c in ages]
    )


def latest_of_each(sources: dict[str, DataFrame]) -> DataFrame:
    """The latest record of each invoice over several tables of baskets, with the tables that hold it.

    Null text becomes empty, null numbers 0 and null items an empty array, nested ones too.
    """

    def named(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(*[_filled(F.col(f.name), f.dataType).alias(f.name) for f in rows.select(*BASKET_COLUMNS).schema], "record_ts", F.lit(name).alias("source"))

    rows = reduce(DataFrame.unionByName, [named(name, rows) for name, rows in sources.items()]).where("invoice_number <> ''")
    values = [c for c in BASKET_COLUMNS if c != "invoice_number"]
    return rows.groupBy("invoice_number").agg(
        F.max_by(F.struct(*values, "record_ts"), "record_ts").alias("latest"),
        F.count("*").alias("records"), F.array_sort(F.collect_set("source")).alias("sources"),
    ).select("invoice_number", "latest.*", "records", "sources")


def _filled(value: Column, kind) -> Column:
    """A value without nulls, but for structs that are absent as a whole."""
    name = kind.typeName()
    if name == "struct":
        return F.when(value.isNotNull(), F.struct(*[_filled(value[f.name], f.dataType).alias(f.name) for f in kind]))
    if name == "array":
        return F.coalesce(F.transform(value, lambda item: _filled(item, kind.elementType)), F.array().cast(kind))
    return F.coalesce(value, F.lit("" if name == "string" else 0).cast(kind))
