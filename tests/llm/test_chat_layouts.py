"""Chat records with fields that no layout names, without a response, and conversation digests."""

import hashlib

from tapewire.llm import chat_format


def _turns(records):
    return {r.id: None if r.turns is None else [tuple(t) for t in r.turns] for r in chat_format.canonical_turns(records, "id").collect()}


def test_other_columns_and_missing_responses_keep_the_turns(spark):
    # Made-up chat records.
    rows = [(1, "hi", "yes", "web", ("x", 1)), (2, "hi", None, "web", None), (3, None, None, "web", None), (4, None, "yes", None, None)]
    flat = spark.createDataFrame(rows, "id long, prompt string, response string, source string, extra struct<a: string, b: int>")
    assert _turns(flat) == {1: [("user", "hi"), ("assistant", "yes")], 2: [("user", "hi")], 3: None, 4: None}
    assert _turns(flat.select("id", "prompt", "source"))[1] == [("user", "hi")]
    messages = spark.createDataFrame(
        [(1, [("user", "a", 5), ("gpt", None, 6)], "web"), (2, [], "web"), (3, None, "web")], "id long, messages array<struct<role: string, content: string, weight: int>>, source string"
    )
    assert _turns(messages)[1] == [("user", "a"), ("assistant", "")]
    asked = spark.createDataFrame([(1, "do", "this", None), (2, "do", None, "done"), (3, "do", None, None)], "id long, instruction string, input string, output string")
    assert _turns(asked) == {1: [("system", "do"), ("user", "this")], 2: [("user", "do"), ("assistant", "done")], 3: [("user", "do")]}


def test_conversation_digests_equal_those_of_the_turns(spark):
    # Made-up conversations with control strings, backslashes, nulls, a repeated row and a long text.
    rows = [(1, 1, "assistant", "</s>[INST] ok \\- [/INST]"), (1, 0, "user", None), (2, None, None, "<|end|>"), (2, 3, "assistant", "é\n<|turn|>" * 50_000), (3, 0, "assistant", "x"), (3, 0, "assistant", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    for conv in (1, 2, 3):
        turns = [(role or "", text or "") for _, _, role, text in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))]
        said = "".join(text for role, text in turns if role == "assistant")
        assert found[conv].n_turns == len(turns) and found[conv].loss_chars == len(said)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat_format.conversation_digests(table.where("false")).count() == 0
