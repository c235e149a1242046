"""What trades and trading rules earn, and how far prices may move next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.functions.time import utc_date
from tickflow.operators import quantiles, sequences
from tickflow.sources.tables import dimension

#: Coins are counted in whole hundred-millionths, so that sums and overlaps are exact.
UNITS = 100_000_000
#: Coins are matched in pieces of about so many trades, so that no task needs all trades of a customer.
TRADES_A_PIECE = 100_000


def priced_trades(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Adds the latest price at or before each trade, and the coins that its value bought or sold then.

    ``trades`` has ts and value, ``ticks`` has timestamp, log_file, line_no and
    price. Of ticks with the same time, the one from the earliest log line counts.
    Trades before the first price are left out.
    """
    first = F.min(F.struct("log_file", "line_no", "price"))
    known = ticks.where((F.col("price") > 0) & F.col("timestamp").isNotNull()).groupBy(F.col("timestamp").alias("ts")).agg(first.alias("first"))
    known = known.select("ts", F.lit(0).alias("side"), F.col("first.price").alias("price"))
    both = sequences.materialize(known.unionByName(trades.withColumn("side", F.lit(1)), allowMissingColumns=True))
    found = sequences.last_marked(both, [], ["ts", "side", "price"], F.col("side") == 0, "ts").where("side = 1 and _anchor is not null")
    coins = F.floor(F.col("value") / F.col("_anchor.price") * UNITS)
    return found.select(*trades.columns, F.col("_anchor.price").alias("price"), coins.alias("coins"))


def _numbered(trades: DataFrame) -> DataFrame:
    """Adds how many coins a customer had bought (``lot``) and sold from stock (``sale``) before each trade, and ``uncovered``.

    A sale beyond the stock is uncovered as far as the running balance falls below
    its least value so far. Sums and least values are taken within days first and
    then over the days, so that a busy customer's trades are spread over tasks.
    """
    day = Window.partitionBy("user_id", "day").orderBy("ts", "event_id", "event_type", "value")
    upto, before = (day.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    bought, sold = (F.when(F.col("buys") == buys, F.col("coins")).otherwise(0) for buys in (True, False))
    rows = trades.withColumn("day", utc_date(F.col("ts"))).select(
        "*", F.sum(bought).over(upto).alias("bought"), F.sum(sold).over(upto).alias("sold")).withColumn("balance", F.col("bought") - F.col("sold"))
    rows = sequences.materialize(rows.select("*", F.min("balance").over(upto).alias("least"), F.min("balance").over(before).alias("least_before")))

    days = rows.groupBy("user_id", "day").agg(
        F.max("bought").alias("bought"), F.max("sold").alias("sold"), F.min("balance").alias("least"), F.count(F.lit(1)).alias("trades"))
    user = Window.partitionBy("user_id")
    earlier = user.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_0") for name in ("bought", "sold")),
                       F.ceil(F.sum("bought").over(user) / F.ceil(F.sum("trades").over(user) / TRADES_A_PIECE)).alias("piece"))
    start = F.col("bought_0") - F.col("sold_0")
    days = days.select("user_id", "day", "bought_0", "sold_0", F.greatest("piece", F.lit(1)).alias("piece"),
                       F.coalesce(F.min(start + F.col("least")).over(earlier), F.lit(0)).alias("least_0"))

    def lacking(least: str) -> Column:
        return -F.least(F.lit(0), F.col("least_0"), start + F.col(least))

    lacked = lacking("least_before")
    uncovered = lacking("least") - lacked
    return rows.join(days, ["user_id", "day"]).select(
        "user_id", "day", "buys", "price", "coins", "piece", uncovered.alias("uncovered"),
        (F.col("bought_0") + F.col("bought") - F.when(F.col("buys"), F.col("coins")).otherwise(0)).alias("lot"),
        (F.col("sold_0") + F.col("sold") - F.when(F.col("buys"), 0).otherwise(F.col("coins")) - lacked).alias("sale"))


def realised_gains(trades: DataFrame) -> DataFrame:
    """Per customer and day of sale: coins sold, what they brought in, and what they had cost, oldest coins first.

    ``trades`` has user_id, ts, event_id, event_type, value, buys, price and coins.
    The n-th coin sold is the n-th bought, so sales and purchases are laid along
    one line of coins, which is cut into pieces that are matched independently.
    """
    rows = sequences.materialize(_numbered(trades))
    covered = F.col("coins") - F.col("uncovered")
    nothing = F.lit(0.0)
    sales = rows.where(~F.col("buys")).select(
        "user_id", F.col("day").alias("sale_date"), covered.alias("coins_sold"), F.col("uncovered").alias("coins_uncovered"),
        (covered * F.col("price") / UNITS).alias("proceeds_mad"), nothing.alias("cost_mad"))

    length = F.when(F.col("buys"), F.col("coins")).otherwise(covered)
    spans = rows.select("user_id", "day", "buys", "price", "piece", F.when(F.col("buys"), F.col("lot")).otherwise(F.col("sale")).alias("start"), length.alias("length"))
    spans = spans.where("length > 0").withColumn("until", F.col("start") + F.col("length"))
    spans = spans.withColumn("number", F.explode(F.sequence(F.expr("start div piece"), F.expr("(until - 1) div piece"))))
    spans = spans.withColumns({
        "start": F.greatest("start", F.col("number") * F.col("piece")), "until": F.least("until", (F.col("number") + 1) * F.col("piece"))})
    along = Window.partitionBy("user_id", "number").orderBy("start")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lot = F.last(F.when(F.col("buys"), F.struct("until", "price")), ignorenulls=True).over(so_far)
    sale = F.last(F.when(~F.col("buys"), F.struct("until", "day")), ignorenulls=True).over(so_far)
    met = spans.select("user_id", "start", lot.alias("lot"), sale.alias("sale"), F.lead("start").over(along).alias("next"))
    met = met.where("lot is not null and sale is not null").withColumn("coins", F.least("next", "lot.until", "sale.until") - F.col("start"))
    none = F.lit(0).cast("long")
    costs = met.where("coins > 0").select(
        "user_id", F.col("sale.day").alias("sale_date"), none.alias("coins_sold"), none.alias("coins_uncovered"), nothing.alias("proceeds_mad"),
        (F.col("coins") * F.col("lot.price") / UNITS).alias("cost_mad"))
    return sales.unionByName(costs).groupBy("user_id", "sale_date").agg(
        *(F.sum(name).alias(name) for name in ("coins_sold", "coins_uncovered", "proceeds_mad", "cost_mad")))


def backtest_crossovers(prices: DataFrame, hours: Sequence[int], margin: float = 0.001, fee: float = 0.001) -> DataFrame:
    """What holding an asset only while its short moving average is above the long one would have made of 1 in cash.

    ``prices`` has asset_id, hour_start and price_usd for every hour between an
    asset's first and last. All pairs of ``hours`` are tried. ``margin`` is how far
    the short average must be above the long one, ``fee`` the share of wealth that
    each change costs. An asset has one row an hour, whatever the number of quotes.
    """
    hours = sorted(set(hours))
    order = Window.partitionBy("asset_id").orderBy("hour_start")
    known = prices.select(
        "asset_id", "hour_start", F.col("price_usd").alias("price"), F.row_number().over(order).alias("n"),
        F.lead("hour_start").over(order).isNull().alias("ends"),
        *(F.avg("price_usd").over(order.rowsBetween(1 - n, 0)).alias(f"mean_{n}") for n in hours))
    settings = F.array(*(
        F.struct(F.lit(short).alias("short_hours"), F.lit(long).alias("long_hours"), (F.col(f"mean_{short}") > F.col(f"mean_{long}") * (1 + margin)).alias("rises"))
        for short in hours for long in hours if short < long))
    keys = ["asset_id", "short_hours", "long_hours"]
    tried = known.select("asset_id", "hour_start", "price", "n", "ends", F.inline(settings)).where("n >= long_hours")

    order = Window.partitionBy(*keys).orderBy("hour_start")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.lag("rises", 1, False).over(order)
    growth = F.when(held, F.col("price") / F.lag("price").over(order)).otherwise(1.0)
    moves = tried.select(*keys, "hour_start", "price", growth.alias("growth"), (~F.col("ends") & (F.col("rises") != held)).alias("changes"))
    wealth = F.product(F.col("growth") * F.when(F.col("changes"), 1 - fee).otherwise(1.0)).over(so_far)
    course = moves.withColumn("wealth", wealth).withColumn("peak", F.greatest(F.lit(1.0), F.max("wealth").over(so_far)))
    return course.groupBy(*keys).agg(
        F.count_if("changes").alias("trades"), F.max_by("wealth", "hour_start").alias("final_wealth"),
        (F.max_by("price", "hour_start") / F.min_by("price", "hour_start")).alias("hold_wealth"),
        F.min(F.col("wealth") / F.col("peak")).alias("worst_ratio"), F.count(F.lit(1)).alias("hours")).where("hours >= 2").drop("hours")


#: How many days of an average asset count towards an asset's own variance.
POOLED_DAYS = 5
#: An asset's moves say how well its variance fits once it has so many earlier closes, and for so many days.
SETTLED, REMEMBERED = 5, 60
#: 90% of normally distributed values lie within so many standard deviations; used until there are moves to learn from.
NORMAL_WIDTH = 1.645


def price_bands(closes: DataFrame, first_day: str, least_closes: int = 10, thousandths: int = 900) -> DataFrame:
    """A band for each close from ``first_day`` on, learnt from the closes of earlier days only.

    ``closes`` has asset_id, trade_date and close. The variance of an asset's daily
    moves so far is drawn towards that of all assets. How many deviations wide the
    band must be is read from how far recent closes of all assets fell from their
    own forecast. The given share of closes should lie within their band.
    """
    order = Window.partitionBy("asset_id").orderBy("trade_date")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    moves = closes.where("close > 0").select(
        "asset_id", "trade_date", "close", F.lag("close").over(order).alias("last"), (F.row_number().over(order) - 1).alias("earlier"),
        F.datediff("trade_date", F.lag("trade_date").over(order)).alias("days"))
    moves = moves.withColumn("move", F.ln(F.col("close") / F.col("last"))).withColumn("variance", F.col("move") * F.col("move") / F.col("days"))
    moves = sequences.materialize(moves.select("*", F.sum("variance").over(before).alias("own"), F.count("variance").over(before).alias("n")))

    past = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    pooled = moves.groupBy("trade_date").agg(F.sum("variance").alias("sum"), F.count("variance").alias("n")).select(
        "trade_date", F.try_divide(F.sum("sum").over(past), F.sum("n").over(past)).alias("pooled"))
    variance = (F.coalesce("own", F.lit(0.0)) + POOLED_DAYS * F.col("pooled")) / (F.col("n") + POOLED_DAYS)
    scaled = moves.join(dimension(pooled), "trade_date").withColumn("deviation", F.sqrt(variance * F.col("days")))

    missed = scaled.where(F.col("earlier") >= SETTLED).select(
        F.try_divide(F.abs("move"), "deviation").alias("width"), F.explode(F.sequence(F.date_add("trade_date", 1), F.date_add("trade_date", REMEMBERED))).alias("trade_date"))
    widths = quantiles.ranked(missed.where("width is not null"), ["trade_date"], "width").groupBy("trade_date").agg(
        quantiles.nearest_rank("width", thousandths).alias("width"))
    asked = scaled.where((F.col("trade_date") >= F.lit(first_day).cast("date")) & (F.col("earlier") >= least_closes))
    reach = F.exp(F.coalesce("width", F.lit(NORMAL_WIDTH)) * F.col("deviation"))
    return asked.join(dimension(widths), "trade_date", "left").select(
        "asset_id", "trade_date", (F.col("last") / reach).alias("low"), (F.col("last") * reach).alias("high"), "close")
