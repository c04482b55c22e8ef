import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Rows with NULLs, blanks, copies, near copies, a long text and an extra column; all made up for the test."""
    story = " ".join(f"word{place * 7 % 101}x{place}" for place in range(120))
    texts = [None, "", " \n\t", story, story.replace(" ", "  "), story + " end", "a b", "A B", "it's <|endoftext|> über 一二",
             "password = 'abcdef123' and AKIA" + "Q" * 16, "x " * 30_000]
    return spark.createDataFrame([(place, text, "en", None if place % 2 else "src", 0, "extra")
                                  for place, text in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, _kept_id string")
