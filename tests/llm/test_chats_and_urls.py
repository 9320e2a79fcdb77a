"""Chat formatting read back, and url rules, over small rows made up here."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm import url_filter
from tidemark.llm.chat_format import CONTROLS, ChatCodec, conversation_digests, escape, format_turns, unescape
from tidemark.llm.url_filter import Rule, RuleIndex, index_bytes, judge, judge_urls, split_url


@given(st.lists(st.sampled_from([*CONTROLS, "\\", "a", "<", "\n"])).map("".join))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text


def test_conversations_read_back(spark):
    # Turns made up for the test, some of which quote control strings.
    turns = [(1, 1, "assistant", r"\</turn> <says>" + "\\"), (1, 0, "user", None), (1, 2, "assistant", "ok"), (2, None, None, "x")]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversation_digests(format_turns(df, ranks), ranks).collect()}
    said = turns[0][3] + "ok"
    whole = f"user\n\nassistant\n{turns[0][3]}\nassistant\nok\n"
    assert got[1]["n_turns"] == 3 and got[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert got[1]["loss_chars"] == len(said) and got[1]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[2]["loss_chars"] == 0 and got[2]["turns_sha256"] == hashlib.sha256(b"\nx\n").hexdigest()
    assert conversation_digests(format_turns(df.limit(0), ranks), ranks).count() == 0


@pytest.mark.parametrize("letter", [" ", "\n", "a", "\\"])
def test_millions_of_equal_letters_read_back(letter):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        codec = ChatCodec(file.read())
    text = letter * 5_000_000
    role, said = codec.decode(codec.encode("user", text, True)[0])
    assert (role, unescape(said)) == ("user", text)


RULES = [Rule("com", "/", "allow"), Rule("ads.com", "/", "block"), Rule("b.org", "/x/", "block")]


@pytest.mark.parametrize("url,want", [
    ("https://WWW.Ads.com/a?q", ("ads.com/", "block")), ("http://bads.com/", ("com/", "allow")),
    ("http://b.org/x", (None, None)), ("http://b.org/x/#y", ("b.org/x/", "block")), ("http://ads.com", (None, None)),
    (None, (None, None)), ("ads.com/", (None, None))])
def test_longest_rule_decides(url, want):
    index = RuleIndex(np.frombuffer(index_bytes(RULES), np.uint8))
    assert judge(index, [split_url(url)]) == [want]


def test_hosts_of_very_many_labels_ask_for_few_rules(monkeypatch):
    index = RuleIndex(np.frombuffer(index_bytes([Rule("b.com", "/", "block"), Rule("com", "/", "allow")]), np.uint8))
    asked = []
    find = index.find
    monkeypatch.setattr(index, "find", lambda rules: asked.extend(rules) or find(rules))
    assert judge(index, [("a." * 30_000 + "b.com", "/x"), ("..", "/")]) == [("b.com/", "block"), (None, None)]
    assert asked == ["b.com/", "com/", "./"]


def test_colliding_digests_decide_nothing(monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: 7)
    index = RuleIndex(np.frombuffer(index_bytes(RULES), np.uint8))
    assert index.find(["com/", "ads.com/", "c.net/"]) == ["allow", "block", None]


def test_pages_without_rules(spark):
    pages = spark.createDataFrame([(1, "http://A.b/c"), (2, None)], "page_id long, url string")
    assert sorted(map(tuple, judge_urls(pages, []).fillna("-").collect())) == [(1, "a.b", "/c", "-", "allow"), (2, "", "", "-", "allow")]
