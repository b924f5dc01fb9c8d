"""Tests for free-text place search. The misspelt requests are synthetic."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from hourcast.plans import forecasts
from tests.support import assert_tables_equal, write_table

PLACES = [
    "Quenlow",
    "Port Quenlow",
    "Ölvenrath",
    "L'Hedevarra",
    "Terojaby, Lower Reach",
    "Terojaby",
    "Мазоновен",
    "Ys",
]


def _search(spark, input_dir, places, queries):
    write_table(input_dir, "places", places)
    write_table(
        input_dir,
        "forecast_requests",
        [{"request_id": n, "city_text": query} for n, query in enumerate(queries)],
    )
    results = (
        forecasts.search_places_free_text(spark, str(input_dir))
        .orderBy("request_id")
        .collect()
    )
    assert [row.city_text for row in results] == list(queries)
    return results


def _make_place_rows(names):
    return [
        {"place_id": index, "city": name, "importance": 1 / (index + 1)}
        for index, name in enumerate(names)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_matches_phrases_and_typos(spark, tmp_path):
    expected = {
        " QUENLOW\t": ("Quenlow", "exact"),
        "weather in port quenlow?": ("Port Quenlow", "phrase"),
        "PortQuenlow": ("Port Quenlow", "phrase"),
        "olvenrath": ("Ölvenrath", "phrase"),
        "rain in Ys today": ("Ys", "phrase"),
        "so " * 3000
        + "what about terojaby lower reach": ("Terojaby, Lower Reach", "phrase"),
        "Por Quenlow": ("Port Quenlow", "misspelt"),
        "L'Hedevarrra": ("L'Hedevarra", "misspelt"),
        "is it warm in Qeunlow": ("Quenlow", "misspelt"),
        "Kuenlow": ("Quenlow", "misspelt"),
        "Quenlo": ("Quenlow", "misspelt"),
        "Мазновен": ("Мазоновен", "misspelt"),
        **dict.fromkeys(
            ["Yes", "Qunlw", "somewhere else", "?!", " ", None], (None, None)
        ),
    }
    results = _search(spark, tmp_path, _make_place_rows(PLACES), expected)
    assert {row.city_text: (row.place_name, row.match) for row in results} == expected


def test_ambiguous_typo_resolves_by_request_count_then_importance(spark, tmp_path):
    places = _make_place_rows(["Maldon", "Malton", "Belford", "Bedford"])
    results = _search(spark, tmp_path, places, ["Malon", "Malton", "Beford"])
    assert [row.place_name for row in results] == ["Malton", "Malton", "Belford"]


def test_matches_short_names_with_typos(spark, tmp_path):
    results = _search(
        spark,
        tmp_path,
        _make_place_rows(["Dubai", "Tokyo", "Oslo"]),
        ["Dubi", "Toky", "Olso", "Osl"],
    )
    assert [row.place_name for row in results] == ["Dubai", "Tokyo", "Oslo", "Oslo"]


def test_exact_token_match_outranks_fuzzy_match(spark, tmp_path):
    assert (
        _search(
            spark, tmp_path, _make_place_rows(["Weathers", "Oslo"]), ["weather in Oslo"]
        )[0].place_name
        == "Oslo"
    )


def test_frequent_query_terms_are_downweighted(spark, tmp_path):
    queries = [
        "weather forecast for Olso",
        "forecast Oslo",
        *(f"weather forecast {i}" for i in range(200)),
    ]
    results = _search(
        spark, tmp_path, _make_place_rows(["Weathers", "Forecast", "Oslo"]), queries
    )
    assert [row.place_name for row in results[:2]] == ["Oslo", "Oslo"]


def test_empty_gazetteer_returns_no_match(spark, tmp_path):
    assert _search(spark, tmp_path, [], ["Quenlow"])[0].place_id is None


def test_resolves_most_misspelt_names_in_real_gazetteer(spark, data_dir, tmp_path):
    places = pd.read_parquet(f"{data_dir}/places.parquet")
    rng = random.Random(4)

    def make_typo_query(name: str) -> str:
        pos = rng.randrange(len(name) - 1)
        typo = rng.choice(
            [
                name[pos + 1],
                "q" + name[pos + 1],
                "q" + name[pos : pos + 2],
                name[pos + 1] + name[pos],
            ]
        )
        template = rng.choice(["{}", "weather in {}", "will it rain near {} today?"])
        return template.format(name[:pos] + typo + name[pos + 2 :])

    names = [name.strip() for name in places.city]
    results = _search(
        spark,
        tmp_path,
        places.to_dict("records"),
        [make_typo_query(name) for name in names],
    )
    correct_count = sum(
        (row.place_name or "").lower() == name.lower()
        for row, name in zip(results, names)
    )
    assert correct_count >= 0.97 * len(names)


def test_exact_matches_agree_with_resolve_places(spark, data_dir):
    columns = ["request_id", "place_id", "latitude", "longitude"]
    exact_df = forecasts.search_places_free_text(spark, data_dir).where(
        "match = 'exact'"
    )
    assert_tables_equal(
        exact_df.select(columns),
        forecasts.resolve_places(spark, data_dir).dropna().select(columns),
    )
