"""Pattern mining on the log: baskets, page sequences, product graphs and linked or scripted visitors."""
