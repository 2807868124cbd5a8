"""Token ids compared with those of the tokenizers library."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from mrrlake.llm.queries import tokenizer_file
from mrrlake.llm.tokens import encode_texts


def test_added_tokens_are_encoded_as_by_the_library():
    end, chance = "<|endoftext|>", random.Random(2)
    texts = [end, f"a{end}b", f"{end} it's", f"two words  {end}", f"  {end}{end}  x", "<|endof", "text|>", "", f"é{end}'s 12",
             "<|endoftext|", ">"]
    texts += ["".join(chance.choice([end, " ", "a", "'s", "1", "\n", "é", "<|", "."]) for _ in range(30)) for _ in range(300)]
    library = Tokenizer.from_file(tokenizer_file())
    found = []
    for _, _, ids, first in encode_texts(pa.array(texts), tokenizer_file()):
        found += [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]
