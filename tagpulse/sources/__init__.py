"""Readers and writers: tables, wire and raw JSON, archive, versioned stores."""
