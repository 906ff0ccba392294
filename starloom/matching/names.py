"""Find duplicate companies by fuzzy name matching."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from starloom.functions.text import match_key, single_spaced, trigrams
from starloom.operators.pairs import pairs_within, with_both_items
from starloom.operators.similarity import find_similar_sets
from starloom.operators.skew import skew_join, with_group_aggregates
from starloom.runtime import checkpoint


def find_similar_companies(
    companies: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return all company pairs whose names have a trigram similarity of at least `threshold`.

    Names are deduplicated before the similarity search. They are expanded back to companies only
    at the end, where every generated pair is an output row.
    """
    names = companies.selectExpr(
        "company_id", f"{single_spaced(match_key('name'))} AS name"
    )
    names = names.filter("length(name) >= 3")
    name_aggregates = {"id": "min(company_id)", "namesakes": "count(*)"}
    company_names = checkpoint(with_group_aggregates(names, ["name"], name_aggregates))
    exact_matches = pairs_within(
        company_names.filter("namesakes > 1"), "id", "company_id", "namesakes"
    )
    distinct_names = company_names.filter("company_id = id")
    similar_names = find_similar_sets(
        distinct_names.selectExpr("id", f"{trigrams('name')} tokens"), threshold
    )
    pairs = expand_to_company_pairs(similar_names, company_names).selectExpr(
        "least(one, other) AS company_a",
        "greatest(one, other) AS company_b",
        "similarity",
    )
    return pairs.union(exact_matches.selectExpr("a.company_id", "b.company_id", "1D"))


def expand_to_company_pairs(
    similar_names: DataFrame, company_names: DataFrame
) -> DataFrame:
    """Expand name pairs to company pairs, in the columns `one` and `other`.

    The less frequent name is expanded first. Companies with a frequent name are then on the salted
    side of the last join and are never shuffled by the other name's key.
    """
    name_counts = company_names.filter("company_id = id").select("id", "namesakes")
    name_pairs = similar_names.selectExpr(
        "id_a AS item_a", "id_b AS item_b", "similarity"
    )
    pairs = with_both_items(name_pairs, name_counts, "size").selectExpr(
        "IF(size_a <= size_b, item_a, item_b) AS rarer",
        "IF(size_a <= size_b, item_b, item_a) AS commoner",
        "similarity",
    )
    for join_key, company_col in (("rarer", "one"), ("commoner", "other")):
        pairs = skew_join(
            company_names.select("id", "company_id").toDF(join_key, company_col),
            pairs,
            join_key,
            "inner",
        )
    return pairs
