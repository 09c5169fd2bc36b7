"""Parts of credentials in texts. All credentials here are made up for the test."""

import re
import time

from rigsight.llm import credentials

ACCESS_ID = "AKIA" + "Q7ZK2M4N8P3R5T6V"
HEX_RUN = "0123456789abcdef0123"
BARE = "k9Xv2LmQ8rTz4WnB7yPd"


def kinds(text):
    return [kind for kind, _, _ in credentials.linked_parts(text)]


def brute_force_strong(text):
    """The strong parts by plain patterns over the whole text, filtered afterwards."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda x: (x[1], ["assign", "access", "hex"].index(x[0])))


def test_strong_parts_equal_plain_patterns():
    texts = [
        f"password = {HEX_RUN}, then API_KEY:'{BARE}' and {ACCESS_ID}",
        "token: secret = abcdefghijklmnop",  # the short first match uses up the second word
        "token=password=abcdefghijklmnop",
        "ſecret=abcdefghijklmnop toKen=abcdefghijklmnop",  # only A-Z and a-z count as letters of a key word
        "AKIAAKIA1234 AKIA1 " + "f" * 40 + "é" * 5 + HEX_RUN,
        'apikey"  :  "' + "x" * 11,
        'Passwd"  :  "' + "x" * 12,
    ]
    for text in texts:
        strong = [part for part in credentials.linked_parts(text) if part[0] in credentials.STRONG_KINDS]
        assert strong == brute_force_strong(text), text


def test_weak_parts_need_a_complement():
    assert kinds("user=alice") == []
    assert kinds("see https://db.example/x") == []
    assert kinds(BARE) == []
    assert kinds(f"user=alice token={HEX_RUN}") == ["user", "assign", "hex"]
    assert kinds(f"https://db.example/x {HEX_RUN}") == ["endpoint", "hex"]
    assert kinds(f"{ACCESS_ID} {BARE}") == ["access", "bare"]
    assert kinds(f"login: bob, {BARE}") == ["user", "bare"]
    assert kinds("user=alice https://db.example/x") == []


def test_links_span_the_scope_and_stay_within_it():
    assert kinds(f"user=alice {'. ' * 150}{HEX_RUN}") == ["user", "hex"]
    assert kinds(f"{ACCESS_ID} {'. ' * 125}{BARE}") == ["access", "bare"]
    assert kinds(f"user=alice\n\n{HEX_RUN}") == ["hex"]
    assert kinds(f"user=alice\n{HEX_RUN}\n\n") == ["user", "hex"]


def test_long_bare_secrets_are_found_whole():
    assert credentials.linked_parts(f"{ACCESS_ID} {BARE * 50}")[1:] == [("bare", 21, 1021)]


def test_table_with_null_empty_and_repeated_rows(spark):
    rows = [(1, f"é {HEX_RUN}", "x"), (2, None, "x"), (3, "", "x"), (1, f"é {HEX_RUN}", "x"), (None, "no secret", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, parts string")
    found = [(r.doc_id, [tuple(part) for part in r.parts]) for r in credentials.find_credentials(docs).collect()]
    assert found == [(1, [("hex", 2, 22)]), (2, []), (3, []), (1, [("hex", 2, 22)]), (None, [])]
    assert credentials.find_credentials(docs.limit(0)).count() == 0


def test_bare_secrets_are_judged_by_their_own_characters():
    assert kinds("user=alice abcdefghijklmnopqrst12345,X") == []
    assert kinds("user=alice ABCDEFGHIJKLMNOPQRST12345;x") == []


def test_long_text_without_blanks_takes_linear_time():
    started = time.process_time()
    assert kinds("user=alice " + "a1,b2;" * 170_000) == []
    assert time.process_time() - started < 2


def test_very_long_text():
    text = "word " * 400_000 + f"user=eve {HEX_RUN}"
    assert kinds(text) == ["user", "hex"]
