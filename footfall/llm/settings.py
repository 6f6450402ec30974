"""Settings shared by the built-in corpus queries and the corpus pipeline."""

import os
import warnings

from pyspark.sql import SparkSession

# Weights assigned to sources round-robin, in order of source name.
SOURCE_WEIGHTS = (5, 2, 1)

# The tokenizer vocabulary used to pack documents, and the end-of-document token ID.
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.footfall.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "for trial runs only"


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and use an insecure default if it is unset."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    warnings.warn(
        f"set {PSEUDONYM_KEY_CONF}, or anyone can undo the pseudonyms", stacklevel=2
    )
    return _INSECURE_DEFAULT_KEY
