"""Operators that handle each document on its own: tokens, secrets, languages, pseudonyms."""

import base64
import hashlib
import os
import re

import pytest
import tiktoken

from strata.llm import byte_bpe, language_id, pseudonyms, secret_scan
from strata.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "  \n\n x ", "a\r\n\tb  c", "<|endoftext|> it's", "é 😀👨‍👩 ½²", ".\x1c\x85 \x0b z", "a" * 50_000 + " b" * 50_000, "same", "same"]


def documents(spark, texts, extra="token_ids"):
    """Documents with a repeated id, a null id and a column named like a result."""
    rows = [(None if n == 3 else n // 2 * 2, text, "other") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra} string")


def test_tokens_are_those_of_the_rank_file_and_decode_exactly(spark):
    lines = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    expected = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.read_vocabulary()
    encoded = byte_bpe.encode(documents(spark, ODD_TEXTS).coalesce(1), vocabulary, spans=True)
    rows = encoded.collect()
    assert [r["token_ids"] for r in rows] == [expected.encode_ordinary(t or "") for t in ODD_TEXTS]
    assert [bytes(r["decoded"]) for r in byte_bpe.decode(encoded, vocabulary).collect()] == [(t or "").encode() for t in ODD_TEXTS]
    tokenizer = byte_bpe.codec(vocabulary).tokenizer
    for row, text in zip(rows, ODD_TEXTS):
        assert list(zip(row["char_starts"], row["char_ends"])) == tokenizer.encode(text or "", add_special_tokens=False).offsets
    assert byte_bpe.encode(documents(spark, []), vocabulary).count() == 0


def expected_spans(text):
    key = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(key, text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(spans)]


def test_secrets_equal_a_scan_without_index(spark, sf001):
    made_up = [  # credentials made up for this test
        None, "", "ab", "é API_KEY = 'abcdef'", "token=token :abcdef", "secret: ab", "AKIA" + "B" * 15, "AKIA" + "B" * 16,
        "xAKIAAKIA" + "B2" * 9, "PassWord=" + "0a" * 12, "f" * 23 + " " + "f" * 24, "pass word= abcdef", "tok", "en=abcdef", "x " * 90_000 + "apikey:zzzzzz"]
    found = secret_scan.scan(documents(spark, made_up, "secrets").coalesce(1)).collect()
    assert [[tuple(s) for s in r["secrets"]] for r in found] == [expected_spans(t or "") for t in made_up]
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    spans = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secret_scan.scan(docs).collect()}
    assert spans == {r["doc_id"]: expected_spans(r["text"]) for r in docs.collect()}
    assert sum(map(len, spans.values())) > 10


def test_redaction_masks_secrets_only(spark):
    docs = documents(spark, ["my token=abcdef12 here", None, "clean", "token=" + "a1" * 14 + "!"], "secrets")  # made up
    assert [r["text"] for r in secret_scan.redact(docs.coalesce(1)).collect()] == ["my [secret] here", None, "clean", "[secret]!"]


@pytest.mark.parametrize("pattern, clauses", [("[0-9a-f]{24,}", 0), ("AKIA[A-Z]+", 1), ("(?:abc|de)x", 1), ("(?:abc)?", 0), ("abc[0-9]+defg", 2)])
def test_mandatory_trigrams(pattern, clauses):
    assert len(secret_scan.trigram_query(pattern)) == clauses


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(~language_id.held_out())))
    rows = found.where(language_id.held_out()).select("lang", "lang_pred", "lang_score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["lang_score"] <= 1 for r in rows)


def test_languages_without_letters_or_examples(spark):
    texts = [None, "", "123 .-", "the cat and the dog", "der Hund und die Katze", "a"] * 3
    docs = spark.createDataFrame([(n, t, [None, "en", "de", "en", "de", "en"][n % 6], "x") for n, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, lang_pred string")
    rows = language_id.identify(docs, language_id.train(docs)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:5]] == ["und", "und", "und", "en", "de"] and rows[0]["lang_score"] == 0
    nothing = language_id.identify(docs, language_id.train(docs.where("false")))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}
    assert language_id.identify(docs.where("false"), language_id.train(docs)).count() == 0
    one = language_id.identify(docs, language_id.train(docs.where("lang = 'en'")))
    assert {r["lang_pred"] for r in one.collect()} == {"und", "en"}


def test_many_languages_have_different_codewords():
    for count in (2, 3, 7, 8, 40):
        codes = language_id.code_matrix(count)
        assert len({tuple(row) for row in codes.tolist()}) == count and (abs(codes.sum(axis=0)) < count).all()


def test_pseudonyms_keep_formats_and_links(spark):
    private = [  # made up for this test
        "card 4111 1111 1111 1111, again 4111111111111111.", "no card 4111111111111112", "call +1 (487) 555-7209 now",
        "from 97.51.17.173 or 999.1.1.1", "born 1984-02-29, not 1983-02-29", "to ann.lee7@mail.example.com", None, "", "clean 12 text"]
    rows = [r["text"] for r in pseudonyms.pseudonymise(documents(spark, private).coalesce(1), b"key").collect()]
    first, second = re.findall(r"\d[\d ]+\d", rows[0])
    assert first.replace(" ", "") == second != "4111111111111111" and pseudonyms.check_digit(second[:-1]) == int(second[-1])
    assert rows[1] == private[1] and rows[6:] == private[6:]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} now", rows[2]) and "555-7209" not in rows[2]
    assert "97.51.17.173" not in rows[3] and rows[3].endswith("999.1.1.1")
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, not 1983-02-29", rows[4]) and "1984-02-29" not in rows[4]
    assert re.fullmatch(r"to [a-z]{3}\.[a-z]{3}\d@mail\.example\.com", rows[5])
    assert pseudonyms.pseudonymise(documents(spark, []), b"key").count() == 0


def test_values_side_by_side_are_replaced_as_if_alone():
    own = pseudonyms.Pseudonymiser(b"key")
    values = [  # made up for this test
        "4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005", "4111111111111111", "+1 (843) 555-7672", "+44 20 7946 0958", "+498912345678",
        "170.106.47.218", "8.8.8.8", "2024-03-05", "05.03.2024", "12/25/2001", "25/12/2001", "12ann.lee@example.com", "ann7@example.com",
        "(843) 555-7672", "212-555-0123", "123-45-6789", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "2024-03-05T10:30"]
    for first in values:
        for second in values:
            (a, seen), (b, more) = own.replace(first), own.replace(second)
            assert a != first and own.replace(f"{first} {second}") == (f"{a} {b}", seen + more), (first, second)
    for card in values[:4]:
        new = own.replace(card)[0]
        for text in ("{} 12/26", "{} 123", "12 {}", "12/26 {} 123", "no 7 {} 7th", "{}-1"):
            assert own.replace(text.format(card))[0] == text.format(new), (text, card)
    for text in ("1234 5678 9012 3456 12/26", "1 2 3 4 5", "4111111111111112 12"):
        assert own.replace(text)[0] == text


def test_account_numbers_get_right_check_digits():
    own = pseudonyms.Pseudonymiser(b"key")
    for account in ("DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"):  # published examples
        new, seen = own.replace(f"to {account}, soon")
        assert seen == {"account": 1} and new != f"to {account}, soon" and [c == " " for c in new] == [c == " " for c in f"to {account}, soon"]
        assert pseudonyms.account_remainder(new[3:-6].replace(" ", "")) == 1
    for text in ("DE88 3704 0044 0532 0130 00", "000-12-3456", "666-12-3456", "999-12-3456", "123-00-4567", "123-45-0000", "112-555-0123"):  # made up
        assert own.replace(text) == (text, {})


def test_e_mail_names_of_any_length_keep_nothing():
    own = pseudonyms.Pseudonymiser(b"key")
    for length in (1, 2, 63, 64, 65, 120, 1_000, 10_000):  # names made up for this test
        names = ["ab3"[n % 3 :] + ("abcdefghij0123456789" * 600)[n : n + length] for n in range(3)]
        names = [name[:length] for name in names]
        new = [own.name(name) for name in names]
        assert all(len(a) == len(b) and a != b and a[:20] != b[:20] for a, b in zip(names, new)) and len(set(new)) == len(set(names))


def test_pseudonyms_are_a_permutation_without_fixed_points():
    order = pseudonyms.Permutation(hashlib.sha256(b"test").digest())
    for size in (2, 10, 1000):
        new = [order.next(n, size, "kind") for n in range(size)]
        assert sorted(new) == list(range(size)) and all(a != b for a, b in enumerate(new))


def test_dates_keep_their_order_of_day_and_month():
    own = pseudonyms.Pseudonymiser(b"key")
    days = [f"{a:02}/{b:02}/2001" for a in range(1, 32) for b in range(1, 32)]
    new = {day: own.number("date", day) for day in days}
    real = [day for day in days if new[day]]
    assert len(real) == 365 + (365 - 12 * 12) and "12/25/2001" in real and "25/12/2001" in real and "13/13/2001" not in real
    assert len({new[day] for day in real}) == len(real) and all(new[day] != day for day in real)
    assert all((int(day[:2]) > 12) == (int(new[day][:2]) > 12) for day in real)
    assert own.number("date", "2001-12-25")[:4] == own.number("date", "25.12.2001")[-4:] == new["12/25/2001"][-4:]


def test_number_signs_have_no_language(spark):
    known = [(n, text, lang) for n, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20)]
    model = language_id.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    found = language_id.identify(documents(spark, ["\u00bd \u00b2 \u2460", "\u2167 12", None, "der die das und", "a"]).coalesce(1), model).collect()
    assert [r["lang_pred"] for r in found][:4] == ["und", "und", "und", "de"]
    assert [r["lang_score"] for r in found][:3] == [0, 0, 0] and found[4]["lang_ambiguous"]
