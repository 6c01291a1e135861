"""``DataFrame -> DataFrame`` building blocks of the pipeline.

Operators never collect, cache or change session settings; they only declare
plans, so Catalyst can push filters and prune columns across them.
"""
