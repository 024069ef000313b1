"""DataFrame transformations that neither reference named tables nor write output."""
