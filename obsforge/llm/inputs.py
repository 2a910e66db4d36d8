"""Input tables, tokenizer path and pseudonymization secret for the corpus queries and pipeline."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

END_OF_DOCUMENT = 1
# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.obsforge.pseudonyms.secret"

_DEMO_SECRET = "published with the library, for trial runs only"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def pseudonym_secret(spark: SparkSession) -> bytes:
    """Return the pseudonymization secret from the session config.

    If unset, warn and fall back to the public demo secret, which lets anyone reverse the pseudonyms.
    """
    if not (secret := spark.conf.get(SECRET_CONFIG_KEY, None)):
        log.warning(
            "%s is not set: these pseudonyms protect nothing.", SECRET_CONFIG_KEY
        )
    return (secret or _DEMO_SECRET).encode()
