"""Apportionment: capped proportional allocation, and integer seat allocation by Sainte-Lague.

Each party is a row in a DataFrame of any size. Only global aggregates are collected to the driver.
"""

import heapq
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from roadlens.operators.ranking import with_row_numbers

# Explode a large party's candidate seats in chunks of this size so no single row holds them all.
_SEATS_PER_ROW = 4096


def compute_capped_share(
    parties: DataFrame, total: float, weight: Column, cap: Column
) -> Column:
    """Return each party's weighted share of `total`, redistributing any excess over its cap.

    The allocation per unit of weight only increases as parties reach their caps, so it converges
    in a few aggregations. A party with a null or non-positive weight gets zero.
    """
    eligible_df = parties.where(weight > 0)
    rate = 0.0
    prev_num_capped = None
    while True:
        is_capped = cap <= weight * rate
        num_capped, capped_total, uncapped_weight = eligible_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return when(weight > 0, least(cap, weight * rate)).otherwise(0.0)
        rate = max(rate, (total - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def with_seats(
    parties: DataFrame, key_col: str, votes_col: str, num_seats: int
) -> DataFrame:
    """Add a `seats` column using a distributed version of `allocate_sainte_lague`.

    Ties go to the smallest `key_col`. Rounding changes each party's allocation by at most half a
    seat, so two common divisors give lower and upper bounds, and only the quotients between those
    bounds need to be ranked.
    """
    votes = col(votes_col)
    num_parties, total_votes = parties.agg(count_if(votes > 0), F.sum(votes)).first()
    if not num_parties:
        return parties.withColumn("seats", lit(0).cast("long"))

    def round_quota(house_size: float) -> Column:
        return floor(votes * (max(house_size, 0) / total_votes) + 0.5)

    min_seats = round_quota(num_seats - num_parties / 2 - 1)
    max_seats = round_quota(num_seats + num_parties / 2 + 1)
    [(num_allocated,)] = parties.agg(F.sum(min_seats)).collect()
    chunk_start = col("_run")
    prior_seats = col("_before")
    chunk_seats = sequence(
        chunk_start, least(chunk_start + _SEATS_PER_ROW, max_seats) - 1
    )
    quotients = (
        parties.where(max_seats > min_seats)
        .withColumn(
            "_run", explode(sequence(min_seats, max_seats - 1, lit(_SEATS_PER_ROW)))
        )
        .withColumn("_before", explode(chunk_seats))
        .select(key_col, (votes / (2 * prior_seats + 1)).alias("_quotient"))
    )
    ranked = with_row_numbers(quotients, [desc("_quotient"), key_col], "_place")
    extra_seats = ranked.where(col("_place") <= num_seats - num_allocated).groupBy(
        key_col
    )
    joined = parties.join(extra_seats.agg(count("*").alias("seats")), key_col, "left")
    return joined.withColumn("seats", min_seats + zeroifnull("seats"))


def allocate_sainte_lague(votes: Sequence[Fraction | int], num_seats: int) -> list[int]:
    """Allocate each seat to the highest `votes / (2 * seats won + 1)`; the first party wins ties."""
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    # A common divisor allocates most seats up front, leaving at most one per party for the heap.
    base_seats = max(num_seats - Fraction(len(votes), 2), 0)
    allocation = [
        int(vote * base_seats / total_votes + Fraction(1, 2)) for vote in votes
    ]
    heap = [(-Fraction(vote, 2 * allocation[i] + 1), i) for i, vote in enumerate(votes)]
    heapq.heapify(heap)
    for _ in range(num_seats - sum(allocation)):
        i = heap[0][1]
        allocation[i] += 1
        heapq.heapreplace(heap, (-Fraction(votes[i], 2 * allocation[i] + 1), i))
    return allocation
