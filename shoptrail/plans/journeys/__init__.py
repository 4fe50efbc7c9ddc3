"""Analyses that depend on the order of actions: page paths, funnels, attribution and visits."""
