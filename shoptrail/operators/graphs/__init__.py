"""Iterative graph algorithms over edge tables with ``source`` and ``target`` columns.

Each iteration is a join and an aggregation, so a node's neighbours are never collected in one place. Iterations are
checkpointed to scratch tables, which truncates lineage and limits recomputation after executor loss to one iteration.
Edges that are joined repeatedly are written once to a bucketed table, so only the node values are shuffled.
"""
