from conformant.llm.chat_snapshots import chat_texts

TURNS = "conv_id long, turn long, role string, text string, n_copies int"


def _chats(spark, rows):
    return sorted((r.conv_id, r.n_turns, r.n_copies, r.text) for r in chat_texts(spark.createDataFrame([(*r, 0) for r in rows], TURNS)).collect())


def _said(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_beginnings_of_longer_conversations_go(spark):
    # made-up chats
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, i, *talk[i]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for i in range(n)] + [(5, 0, "user", "hi"), (5, 1, "assistant", "yes")]
    assert _chats(spark, rows + rows[:2]) == [(2, 3, 2, _said(*talk)), (5, 2, 1, _said(("user", "hi"), ("assistant", "yes")))]


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "user", "a<|im_end|>"), (2, 0, None, ""), (None, 0, "user", "lost")]
    assert _chats(spark, rows) == [(1, 2, 1, _said(("unknown", ""), ("user", "a< |im_end|>")))]
    assert _chats(spark, []) == []
