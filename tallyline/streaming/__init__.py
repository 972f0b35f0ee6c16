"""Structured Streaming versions of the jobs.

Each job has a *builder* that turns streaming inputs into a streaming
DataFrame and a *runner* that starts it with a checkpoint, so a stopped run
restarts where it stopped with no lost and no repeated output.  The runners
used by the registered queries process everything available and return the
sink's contents as a batch DataFrame.
"""
