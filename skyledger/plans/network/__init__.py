"""Graph analyses of the route network: airport centrality and reachability."""
