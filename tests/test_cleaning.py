"""Typing of raw records. All records here are made up, and many are corrupted on purpose."""

import json
import random
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, lit

from erario.functions import json_text
from erario.functions.coerce import to_amount, to_day, to_integer
from erario.functions.suppliers import tax_id_is_valid
from erario.plans.cleaning import clean, parse_records
from erario.runtime import create_small_df
from erario.schema import EXPENSES, MEMBERS
from erario.session import temporarily
from tests.support import collect_sorted_rows


def apply_column_function(spark, function, inputs) -> dict:
    df = create_small_df(spark, {"text": "string"}, [(text,) for text in inputs])
    return dict(df.select("text", function(col("text"))).collect())


def parse_strict_json(text: str):
    """Parse JSON, rejecting NaN and Infinity and keeping float literals verbatim to detect reformatting."""
    return json.loads(
        text, parse_constant=int, parse_float=lambda literal: ("number", literal)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_integer_accepts_only_whole_numbers_in_range(spark, ansi):
    cases = {
        **{
            "12": 12,
            " 12 ": 12,
            "12.0": 12,
            "1e3": 1000,
            "03": 3,
            "+4": 4,
            "-0.0": 0,
            "120e-1": 12,
            "5.": 5,
        },
        **{"9223372036854775807.0": 2**63 - 1, "-9223372036854775808": -(2**63)},
        **dict.fromkeys(
            [
                "12.5",
                "1e-30",
                "1.0000000000000000000001",
                "9223372036854775808",
                "1e-999999999",
            ]
        ),
        **dict.fromkeys(["", "abc", "1,0", "12\n", "0x1", "1d", "１２", None]),
    }
    with temporarily(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, to_integer, cases) == cases


def test_numeric_casts_match_decimal_arithmetic(spark):
    rng = random.Random(0)
    inputs = {
        "".join(rng.choices("0000115599.e- ", k=rng.randint(1, 6))) for _ in range(4000)
    }
    inputs |= {
        "3.105",
        "-3.105",
        "9999999999999999.994",
        "9999999999999999.995",
        "NaN",
        "Infinity",
    }

    expected_integers = dict.fromkeys(inputs)
    expected_amounts = dict.fromkeys(inputs)
    for text in inputs:
        if (
            re.fullmatch(r" *-?(\d+\.?\d*|\.\d+)(e-?\d+)? *", text)
            and abs(value := Decimal(text)) < 2**63
        ):
            expected_integers[text] = int(value) if value == int(value) else None
            with localcontext(prec=40):
                rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            expected_amounts[text] = rounded if abs(rounded) < 10**16 else None
    assert apply_column_function(spark, to_integer, inputs) == expected_integers
    assert apply_column_function(spark, to_amount, inputs) == expected_amounts


def parse_typed_fields(spark, records, *columns: str) -> dict:
    parsed_df = parse_records(
        create_small_df(spark, {"registro": "string"}, zip(records)), EXPENSES
    )
    assert "Python" not in parsed_df._jdf.queryExecution().executedPlan().toString()
    return {
        record: tuple(values)
        for record, *values in parsed_df.select("registro", *columns).collect()
    }


def test_unquoted_numbers_preserve_precision_and_format(spark):
    cases = {
        '{"valorLiquido":2.6749999999999998}': (Decimal("2.67"), None, None),
        '{"valorLiquido":0.004999999999999999999}': (0, None, None),
        '{"valorLiquido":"1e-10000","codDocumento":1e-400}': (0, None, None),
        '{"valorLiquido":1e99999999999999999999,"codDocumento":0e99999999999}': (
            None,
            0,
            None,
        ),
        f'{{"valorLiquido":"0.{"0" * 20_000}125e20001","codDocumento":7{"0" * 20_000}e-20000}}': (
            1.25,
            7,
            None,
        ),
        '{"codDocumento":12.0000000000000000001,"numDocumento":1.50}': (
            None,
            None,
            "1.50",
        ),
        '{"numDocumento":0.0001}': (None, None, "0.0001"),
        '{"numDocumento":1e400}': (None, None, "1e400"),
        '{"numDocumento": [-0, {"a": 1.50 }, "2.50"]}': (
            None,
            None,
            '[-0,{"a":1.50},"2.50"]',
        ),
        '{"numDocumento":"a\\":1.50,"}': (None, None, 'a":1.50,'),
    }
    assert (
        parse_typed_fields(
            spark, cases, "valor_liquido", "cod_documento", "num_documento"
        )
        == cases
    )


def test_json_envelope_injection_and_malformed_numbers_parse_to_null(spark):
    prefix = '{"codDocumento":7'
    suffixes = [
        '}],"x":[1',
        '},"x":{}',
        "}}}",
        '}},"x":{"":{}',
        ",1.5:2}",
        ',"a":01.5}',
        ',"a":1.}',
        ',"a":1e}',
    ]
    assert set(
        parse_typed_fields(
            spark, [prefix + suffix for suffix in suffixes], "cod_documento"
        ).values()
    ) == {(None,)}


def test_quoted_and_unquoted_numbers_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    expected = {}
    for _ in range(1500):
        fraction = "".join(rng.choices("000499995", k=rng.choice([0, 1, 3, 17, 30])))
        literal = f"{rng.choice(['', '-'])}{rng.randrange(10 ** rng.randint(0, 20))}.{fraction}".rstrip(
            "."
        )
        literal += rng.choice(
            ["", f"e{rng.randint(-25, 25)}", f"E+{rng.randint(0, 30)}"]
        )
        with localcontext(prec=200):
            value = Decimal(literal)
            rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            integer = (
                int(value)
                if value == int(value) and -(2**63) <= value < 2**63
                else None
            )
            fields = (rounded if abs(rounded) < 10**16 else None, integer, literal)
        for token in (literal, f'"{literal}"'):
            expected[
                f'{{"valorLiquido": {token}, "codDocumento":{token} ,"numDocumento":{token}}}'
            ] = fields
    assert (
        parse_typed_fields(
            spark, expected, "valor_liquido", "cod_documento", "num_documento"
        )
        == expected
    )


def test_to_day_accepts_only_valid_iso_dates(spark):
    cases = {
        **dict.fromkeys(
            ["2026-03-05", "2026-03-05T23:59:59-03:00", "2026-03-05 anything"],
            date(2026, 3, 5),
        ),
        **dict.fromkeys(
            [
                "2026-02-30",
                "2026-3-5",
                "2026-03",
                "05/03/2026",
                "2026-03-055",
                " 2026-03-05",
                "",
            ]
        ),
    }
    assert apply_column_function(spark, to_day, cases) == cases


def test_validates_tax_id_check_digits(spark):
    # The valid tax IDs are textbook examples; the invalid ones are synthetic.
    cases = {"11222333000181": True, "52998224725": True}
    cases |= dict.fromkeys(
        ["11222333000180", "11222333000191", "52998224726", "11111111111", "123", ""],
        False,
    )
    assert apply_column_function(spark, tax_id_is_valid, cases) == cases


def test_parses_only_well_formed_json_objects(spark):
    rng = random.Random(0)
    sample = '{"a": [1.5, true, {"b": null}], "c": "x\\"\\u00e9", "d": -2e3}'
    inputs = {
        sample,
        f" {sample}\n",
        sample * 2,
        f"{sample},{sample}",
        f"[{sample}]",
        '{"a": NaN}',
        "",
        "null",
    }
    for _ in range(3000):
        offset = rng.randrange(len(sample) + 1)
        inserted = rng.choice(['"', *"{}[],:'\\ \t0x", ""])
        num_deleted = rng.choice([0, 1, 99])
        inputs.add(sample[:offset] + inserted + sample[offset + num_deleted :])

    def is_object(text: str) -> bool:
        try:
            return isinstance(parse_strict_json(text), dict)
        except ValueError:
            return False

    expected = {text: is_object(text) for text in inputs}
    assert apply_column_function(spark, json_text.is_object, inputs) == expected
    parsed = apply_column_function(
        spark,
        lambda text: json_text.parse(text, "struct<a: string, c: string>"),
        inputs,
    )
    assert {text: fields is not None for text, fields in parsed.items()} == expected


def test_splitting_json_array_preserves_element_values(spark):
    arrays = [
        "[]",
        '[{"a": 0.12345678901234567890123, "b": 1e400, "c": 2.50}]',
        '["\\u007b}"]',
        '[{"a": 1.5, "b": "é\\n"}, {}]',
        '[{"a": 1234567890123456.78, "b": 0.0, "c": "1.0E9", "d": [-1e400]}]',
        '[null, true, 1.50, "x", "{\\"a\\": 1}", ["y"], {"k": "v:"}]',
    ]
    for text, items in apply_column_function(spark, json_text.elements, arrays).items():
        assert [parse_strict_json(item) for item in items] == parse_strict_json(text)
    assert set(
        apply_column_function(
            spark, json_text.elements, ["", "{}", "[1", "[1] 2", '"[1]"', None]
        ).values()
    ) == {None}


def test_set_integer_field_preserves_other_fields(spark):
    cases = {
        "{}": '{"id":7}',
        '{"a":0.0}': '{"a":0.0,"id":7}',
        '{"id":1}': '{"id":7}',
        '{"a":"1","id":{"id":2},"b":{"id":3.10},"c":null,"id":4}': '{"a":"1","b":{"id":3.10},"c":null,"id":7}',
        '{"q\\"":"id"}': '{"q\\"":"id","id":7}',
        '"x"': '{"value":"x","id":7}',
    }
    assert (
        apply_column_function(
            spark, lambda text: json_text.set_integer_field(text, "id", lit(7)), cases
        )
        == cases
    )


def test_text_fields_preserve_strings_and_encode_other_values_as_json(spark):
    record = (
        '{"nomeFornecedor": " São João\\n", "cnpjCpfFornecedor": "00123", "numDocumento": 12345678.50,'
        ' "tipoDespesa": {"a": [1]}, "UrlDocumento": "wrong case", "valorLiquido": 1234567890123456.78}'
    )
    row = parse_records(
        create_small_df(spark, {"registro": "string"}, [(record,)]), EXPENSES
    ).first()
    assert (row.nome_fornecedor, row.cnpj_cpf_fornecedor, row.num_documento) == (
        " São João\n",
        "00123",
        "12345678.50",
    )
    assert (row.tipo_despesa, row.url_documento) == ('{"a":[1]}', None)
    assert row.valor_liquido == Decimal("1234567890123456.78")


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_first_member_and_last_expense(spark, partitions):
    loaded_at = datetime(2026, 5, 1, tzinfo=timezone.utc)
    records_by_position = {
        position: json.dumps(
            {"id": key, "codLote": key, "nome": name, "numDocumento": name}
        )
        for position, key, name in [
            (9, 1, "c"),
            (1, "1", "a"),
            (5, "1.0", "b"),
            (2, None, "d"),
            (3, "?", None),
        ]
    }
    rows = [
        (position, 2026, 3, loaded_at.date(), record)
        for position, record in records_by_position.items()
    ]
    bronze_df = create_small_df(spark, EXPENSES.bronze_columns, rows).repartition(
        partitions
    )
    assert collect_sorted_rows(
        clean(bronze_df, MEMBERS, loaded_at), "id_deputado", "nome_deputado"
    ) == [(None, "d"), (1, "a")]
    assert collect_sorted_rows(
        clean(bronze_df, EXPENSES, loaded_at), "cod_lote", "num_documento"
    ) == [(None, None), (1, "c")]
