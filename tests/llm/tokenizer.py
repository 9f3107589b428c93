import functools
import os

import numpy as np
from tokenizers import Tokenizer


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _loaded(name):
    return Tokenizer.from_file(path(name))


def whole(name, text, end_id=2):
    """Ids of a text encoded in one go."""
    return np.array(_loaded(name).encode(text or "", add_special_tokens=False).ids + [end_id], np.uint32)
