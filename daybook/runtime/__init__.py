"""The session, the shared file system and working folders."""
