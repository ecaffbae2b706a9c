import random
import re

from careops.llm import pseudonyms
from careops.llm.pseudonyms import Pseudonyms, permute


def test_permutation_of_small_ranges():
    for size in (1, 2, 7, 100, 257):
        places = [permute(v, size, "x", b"k") for v in range(size)]
        assert sorted(places) == list(range(size))
        assert [permute(p, size, "x", b"k", back=True) for p in places] == list(range(size))


def test_formats_and_links(spark):
    # All personal data below is made up for the test.
    values = ["ann.b-42@mail.example.com", "10.200.3.4", "2021-02-28", "28.02.2021", "02/28/2021", "4111 1111 1111 1111", "123-45-6789", "+1 (499) 555-6503", "(499) 555-6503", "499-555-6503", "0123456789abcdef" * 2 + "01234567"]
    left = ["4111111111111112", "300.1.2.3", "2021-02-30", "version 3.0.", "1,234,567", "2021", "0" * 5]
    text = "; ".join(values) + " | " + "; ".join(left)
    df = spark.createDataFrame([(1, text, "é"), (2, "again " + values[0] + "!!", None), (3, None, ""), (4, "", "")], "doc_id long, text string, `odd name` string")
    hidden = pseudonyms.pseudonymise(df, b"secret")
    rows = {r.doc_id: r.text for r in hidden.collect()}
    found, same = rows[1].split(" | ")
    assert same == "; ".join(left) and rows[3] is None and rows[4] == ""
    for old, new in zip(values, found.split("; ")):
        assert old != new and (len(old) == len(new) or old == "10.200.3.4")
    assert rows[2] == "again " + found.split("; ")[0] + "!!"
    assert pseudonyms._checksum(re.sub(r"\D", "", found.split("; ")[5])) == 0
    assert [r.text for r in pseudonyms.pseudonymise(hidden, b"secret", back=True).orderBy("doc_id").collect()] == [r.text for r in df.orderBy("doc_id").collect()]
    assert Pseudonyms(b"other").replace(text) != rows[1]


def test_personal_data_beside_other_numbers():
    # All personal data below is made up for the test.
    card, phone, person, day, secret = "4111 1111 1111 1111", "555-123-4567", "123-45-6789", "2024-01-05", "12" + "ab" * 15
    own = Pseudonyms(b"secret")
    new = {value: own.replace(value) for value in (card, phone, person, day, secret, "10.0.0.1")}
    rows = [(phone, " 2024"), (person, " 987-65-4321"), (card, " 123"), ("12345 ", day), ("2024 ", card), ("7 ", card, " 12"), (card, " ", phone), (card, "-", person), (card, " ", day), (card, " ", secret), (card, " ", "10.0.0.1")]
    for parts in rows:
        assert own.replace("".join(parts)) == "".join(new.get(part, part) for part in parts)


def test_rows_of_numbers_can_be_turned_back():
    # All numbers below are made up for the test.
    rng = random.Random(3)
    there, back, changed = Pseudonyms(b"secret"), Pseudonyms(b"secret", back=True), 0
    for _ in range(2000):
        sizes = rng.choices((1, 2, 3, 4, 5, 6, 10, 13, 16), (1, 1, 2, 12, 2, 2, 1, 1, 1), k=rng.randrange(1, 14))
        text = "".join("".join(rng.choices("0123456789", k=n)) + rng.choice("  -") for n in sizes)
        hidden = there.replace(text)
        changed += hidden != text
        assert back.replace(hidden) == text
    assert changed > 300


def test_very_long_secrets_and_foreign_digits():
    # Made up for the test.
    there, back = Pseudonyms(b"secret"), Pseudonyms(b"secret", back=True)
    long = "a1" * 50_000
    text = f"key {long}, call ٤٩٩-555-6503 or 499-555-6503, ١٢٣٤٥٦٧٨٩٠١٢٣٤٥٦"
    hidden = there.replace(text)
    assert long not in hidden and len(hidden) == len(text)
    assert "499-555-6503" not in hidden and "٤٩٩-555-6503" in hidden and "١٢٣٤٥٦٧٨٩٠١٢٣٤٥٦" in hidden
    assert back.replace(hidden) == text


def test_phone_numbers_without_separators():
    # Made up for the test.
    there, back = Pseudonyms(b"secret"), Pseudonyms(b"secret", back=True)
    for text in ("4995556503", "+14995556503", "+49 4995556503", "call 4995556503 2024"):
        hidden = there.replace(text)
        assert hidden != text and len(hidden) == len(text) and back.replace(hidden) == text
    for text in ("1700000000", "0123456789", "49955565031"):
        assert there.replace(text) == text


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pseudonyms.pseudonymise(df, b"secret").count() == 0
