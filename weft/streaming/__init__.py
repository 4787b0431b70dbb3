"""Incremental jobs on Structured Streaming: call-line cleaning, running
call-type and word counts, and call-record upserts.  Each keeps its
progress in a checkpoint folder so it can stop and resume without loss or
double counting."""
