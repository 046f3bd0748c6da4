from decimal import Decimal

from larder.functions.binary import decode_hex_text
from larder.functions.money import line_amount
from larder.functions.phones import dialling_code, to_e164
from larder.functions.text import transliterate


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_transliterate_listed_letters_only(spark):
    got = one(spark, [("Taucherstraße",), ("München",), ("Århus",), ("Tradição",), ("Łódź",), (None,)],
              "s string", transliterate("s"))
    assert got == ["Taucherstrasse", "Muenchen", "Århus", "Tradicão", "Łodz", None]


def test_transliterate_every_mapping(spark):
    got = one(spark, [("äæöøüß àâáå çč éèêëě îïí ł ñńň ôóõő ř śš ť ùûúůű ý źżž",)], "s string",
              transliterate("s"))
    assert got == ["aeaeoeoeuess aaaa cc eeeee iii l nnn oooo r ss t uuuuu y zzz"]


def test_dialling_codes(spark):
    got = one(spark, [("Germany",), ("UK",), (" usa ",), ("Atlantis",), (None,), ("Canada",)], "c string",
              dialling_code("c"))
    assert got == ["49", "44", "1", None, None, "1"]


def test_e164(spark):
    # made-up phone numbers in national formats
    rows = [("030-0074321", "Germany"), ("(5) 555-4729", "Mexico"), ("0049 30 1234", "Germany"),
            (None, "Germany"), ("no digits", "France"), ("123", "Atlantis"), ("+1 825 555 0290", "USA")]
    got = one(spark, rows, "p string, c string", to_e164("p", dialling_code("c")))
    assert got == ["+49300074321", "+5255554729", "+49301234", None, None, None, "+18255550290"]


def test_hex_decoding(spark):
    rows = [("0x4142",), ("0X41",), ("0x414",), ("0xZZ",), (None,), ("0x",)]
    got = one(spark, rows, "h string", decode_hex_text("h"))
    assert [None if g is None else bytes(g) for g in got] == [b"AB", b"A", None, None, None, b""]


def test_line_amount_exact_half_up(spark):
    rows = [(1.15, 3, 0.5), (8.0, 2, 0.0), (10.0, 5, 0.1), (None, 1, 0.0), (2.5, None, 0.0)]
    got = one(spark, rows, "p double, q long, d double", line_amount("p", "q", "d"))
    assert got == [Decimal("1.73"), Decimal("16.00"), Decimal("45.00"), None, None]


def test_line_amount_type(spark):
    df = spark.createDataFrame([(1.0, 1, 0.0)], "p double, q long, d double").select(line_amount("p", "q", "d"))
    assert df.schema[0].dataType.simpleString() == "decimal(18,2)"


def test_e164_as_written(spark):
    # made-up phone numbers
    rows = [("030-0074321",), ("(5) 555-4729",), ("0049 30 1234",), (None,)]
    got = one(spark, rows, "p string", to_e164("p", None, as_written=True))
    assert got == ["+300074321", "+5) 555-4729", "+4930 1234", "+"]


def test_hex_as_written_keeps_the_text(spark):
    got = one(spark, [("0x4142",)], "h string", decode_hex_text("h", as_written=True))
    assert bytes(got[0]) == b"0x4142"
