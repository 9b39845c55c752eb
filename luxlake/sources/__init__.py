"""Sources and sinks: declared schemas, table readers, export unnesting and writers."""

from luxlake.sources.schemas import SCHEMAS
from luxlake.sources.tables import read_table, table_file
