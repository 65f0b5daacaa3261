"""The daily load as a Structured Streaming query over landed files."""
