"""Names of the EVM chains that token contracts live on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chain id (hex) -> chain name.
CHAIN_NAMES = {"0x38": "BSC", "0x89": "POLYGON", "0x1": "ETHEREUM", "0xfa": "FTM"}

# Chain name -> platform key used by the coin catalogue for that chain.
CHAIN_PLATFORMS = {
    "BSC": "binance-smart-chain", "POLYGON": "polygon-pos", "ETHEREUM": "ethereum", "FTM": "fantom",
}


def chain_name(chain_id: Column | str) -> Column:
    """Chain name of a hex chain id, null when unknown. Case of the hex is ignored."""
    col = F.col(chain_id) if isinstance(chain_id, str) else chain_id
    mapping = F.create_map(*[F.lit(x) for kv in CHAIN_NAMES.items() for x in kv])
    return F.try_element_at(mapping, F.lower(F.trim(col)))
