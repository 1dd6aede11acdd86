"""Output sinks: a file-based warehouse and document stores."""
