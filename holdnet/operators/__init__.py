"""Graph building blocks: vertex sets, holders, climbs, components, reachability."""
