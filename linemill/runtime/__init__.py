"""The session, its settings and the shared storage that jobs run on."""
