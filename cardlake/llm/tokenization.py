"""SentencePiece encoding and decoding of documents.

The model is compiled once and shipped to the tasks. No shuffle is required.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cardlake.llm.documents import flatten_struct
from cardlake.llm.piece_model import SentencePieceModel
from cardlake.llm.transducer import Decoder, Encoder
from cardlake.llm.words import map_texts, records
from cardlake.session import ship_module_to_executors

ship_module_to_executors(__name__)


def _encode_texts(encode: Encoder, decode: Decoder, texts: pa.Array) -> pa.Array:
    token_ids = encode(texts)
    return records(token_ids=token_ids, lossless=pc.equal(decode(token_ids), texts))


def encode_documents(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add `token_ids` for the full `text` and a `lossless` flag for whether it round-trips.

    No BOS or EOS tokens are added. The round trip is lossy where the model normalises the text, and
    for U+2581, the space marker. Null or empty texts produce no ids. Ties between paths go to the
    longer final piece. Rows are encoded independently, so duplicate rows get the same ids, and
    empty input returns no rows.
    Other columns are preserved unless an output column has the same name.
    """
    encode_batch = partial(_encode_texts, Encoder(model), Decoder(model))
    return flatten_struct(
        docs, map_texts(encode_batch, "token_ids array<int>, lossless boolean")
    )


def decode_documents(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode the `token_ids` array into the `text` column.

    A null array decodes to null. Control ids are skipped, null or out-of-vocabulary ids decode as
    the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decode = Decoder(model)

    @arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        return decode(batch)

    return df.withColumn("text", decode_batch("token_ids"))
