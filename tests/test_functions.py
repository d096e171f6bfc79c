"""Tests for column expressions on names, URLs and values."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from afluente.functions import names, text, urls, values
from tests import naive

# Synthetic name and URL fragments, randomly combined to generate test inputs.
FRAGMENTS = [
    *"aZ._-/ %+?#:\n\tßº½ﬁŁǄİ٣é数😀",
    *(
        "e\u0301",
        "\u0903",
        "pda",
        "PDA-",
        "-202401",
        "_1",
        "http:",
        "//",
        "%C3%A9",
        "%E9",
        "%2F",
        "%ED%A0%80",
    ),
    *("%F0%9F", ".csv", ".ZIP", "Dicionário", "ftp://h/"),
]


def evaluate_column_function(spark, function, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], "value string")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_expected_outputs(spark, function, examples):
    assert (
        dict(
            zip(
                examples,
                evaluate_column_function(spark, function, examples),
                strict=True,
            )
        )
        == examples
    )


@pytest.fixture(scope="module")
def scrambled():
    rng = random.Random(1)
    return sorted(
        {"".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(6_000)}
    )


def test_group_key(spark):
    examples = {
        "SV_202401_HOSP_CONS.zip": "CONS",
        "dir_a/tabela_precos_por_idade.ZIP": "IDADE",
        "pda-117-rcc-201505": "117_RCC_2015",
        "_PDA--024-icb-SP-201513-.csv": "024_ICB_2015",
        "pda-043-201505.csv": "201505",
        "pda-1-b-2015050.csv": "2015050",
        "tab_007.csv": "007",
        "dados saúde.csv": "DADOS SAUDE",
        "x_weiß.csv": "WEISS",
        "_-_.csv": "SEM_GRUPO",
    }
    assert_expected_outputs(spark, names.group_key, examples)


def test_default_group_takes_precedence_unless_blank(spark):
    assert_expected_outputs(
        spark,
        lambda default: names.group_key(F.lit("x_DET.csv"), default),
        {"\tCôns\xa0": "Côns", " ": "DET", None: "DET"},
    )


def test_slugs(spark):
    assert_expected_outputs(
        spark,
        text.slug,
        {
            "Saúde - 2024/01": "Saude_2024_01",
            "nº ﬁ Łø": "no_fi_Łø",
            "---": None,
            None: None,
        },
    )
    assert_expected_outputs(
        spark, names.group_slug, {"dados.saúde": "DADOS_SAUDE", "###": "SEM_GRUPO"}
    )


def test_source_kind(spark):
    examples = {
        "HTTPS://data.example/a/B.ZIP?v=1": "arquivo_zip",
        "ftp://data.example/a/b c.ods": "arquivo_tabular",
        "ftp://data.example/a": "ftp_pasta",
        "https://data.example/get?f=a.csv": "http_pagina",
        "file:///tmp/a.csv": None,
        None: None,
    }
    assert_expected_outputs(spark, names.source_kind, examples)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.fold_accents, naive.fold),
        (text.fold_accents, text.fold_text),
        (text.slug, lambda value: naive.join_with_underscores(naive.fold(value))),
        (
            lambda value: text.slug(text.slug(value)),
            lambda value: naive.join_with_underscores(naive.fold(value)),
        ),
        (urls.scheme, lambda value: naive.parts(value).scheme),
        (urls.host, lambda value: naive.parts(value).host),
        (urls.url_name, lambda value: naive.parts(value).name),
        (urls.stem, lambda value: urls.split_name(value)[0]),
        (urls.suffix, naive.suffix),
        (names.source_kind, naive.kind),
        (
            names.is_dictionary,
            lambda value: names.is_dictionary_name(naive.basename(value)),
        ),
        (names.group_key, naive.group_of),
        (
            lambda value: names.group_key(F.concat(F.lit("pda_"), value)),
            lambda value: naive.group_of(f"pda_{value}"),
        ),
        (names.group_slug, naive.slug_of),
    ],
)
def test_expression_matches_python_reference_on_random_text(
    spark, scrambled, function, expected
):
    assert_expected_outputs(
        spark, function, {value: expected(value) for value in scrambled}
    )


def test_safe_segments_are_unique_non_hidden_and_length_limited(spark, scrambled):
    inputs = sorted({*scrambled, "..", "数" * 300 + ".csv", "a b%20é.csv"})
    segments = dict(
        zip(
            inputs,
            evaluate_column_function(spark, text.safe_segment, inputs),
            strict=True,
        )
    )
    assert len(set(segments.values())) == len(inputs)
    assert all(
        0 < len(name.encode()) <= 200 and "/" not in name and name[0] not in "._"
        for name in segments.values()
    )
    assert segments["a b%20é.csv"] == "a b%20é.csv"
    assert all(
        segments[name].endswith(".csv") for name in inputs if name.endswith(".csv")
    )


def test_folder_name_requires_alphanumeric_character():
    assert text.to_folder_name(" Carga nº 1/2 ") == "Carga_no_1_2"
    with pytest.raises(ValueError, match="no letter or number"):
        text.to_folder_name("_-_")


def test_value_parsers_return_null_for_invalid_input(spark):
    assert_expected_outputs(
        spark,
        values.parse_integer,
        {"-007": -7, "+1": None, "1\n": None, "1.0": None, str(2**63): None, "٣": None},
    )
    assert_expected_outputs(
        spark,
        values.parse_amount,
        {
            "1,5": Decimal("1.50"),
            "-0.05": Decimal("-0.05"),
            "1.234": None,
            "1" * 13: None,
        },
    )
    assert_expected_outputs(
        spark,
        values.parse_date,
        {"29/02/2024": date(2024, 2, 29), "2023-02-29": None, "2023-1-1": None},
    )
