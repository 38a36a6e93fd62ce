"""Match surplus taxis to deficit cells on one day's grid using an ascending auction.

Each surplus cell bids for units of demand at the deficit cell with the lowest distance plus price.
A sold-out cell raises its price by epsilon, allowing earlier bidders to be outbid. The resulting
plan is within epsilon per taxi of the optimal cost, and the prices give a dual lower bound on that
cost (Bertsekas and Castanon, "The auction algorithm for the transportation problem", 1989).
Epsilon is scaled down until the plan is close enough to that bound.
"""

from collections import Counter, deque

import numpy as np

Cell = tuple[int, int]
Plan = dict[tuple[Cell, Cell], int]


def cells_apart(start: Cell, end: Cell) -> int:
    return abs(start[0] - end[0]) + abs(start[1] - end[1])


class _PriceIndex:
    """Deficit cell prices, indexed so that a lookup scans only one row and one column."""

    def __init__(self, deficit_cells: list[Cell], size: int):
        self._indices = np.arange(size, dtype=float)
        self._gaps = np.abs(self._indices[:, None] - self._indices)
        self.of = np.full((size, size), np.inf)
        self._best_in_column = self.of.copy()
        for cell in deficit_cells:
            self.set(cell, 0.0)

    def set(self, cell: Cell, price: float) -> None:
        self.of[cell] = price
        column, y = self.of[cell[0]], self._indices
        from_north = np.minimum.accumulate(column - y) + y
        from_south = np.minimum.accumulate((column + y)[::-1])[::-1] - y
        self._best_in_column[:, cell[0]] = np.minimum(from_north, from_south)

    def cheapest_from(self, cell: Cell) -> Cell:
        x = int((self._best_in_column[cell[1]] + self._gaps[cell[0]]).argmin())
        return x, int((self.of[x] + self._gaps[cell[1]]).argmin())


def _run_auction(
    supply: dict[Cell, int],
    demand: dict[Cell, int],
    prices: _PriceIndex,
    epsilon: float,
) -> Plan:
    # Units by holder for each deficit cell: offered at the current price, or sold at price + epsilon.
    offered_by_cell = {cell: {None: units} for cell, units in demand.items()}
    sold_by_cell = {cell: Counter() for cell in demand}
    unassigned, bidders = dict(supply), deque(supply)
    while bidders:
        bidder = bidders.popleft()
        while unassigned[bidder]:
            target = prices.cheapest_from(bidder)
            offered = offered_by_cell[target]
            sold = sold_by_cell[target]
            sold[bidder] += offered.pop(bidder, 0)
            while offered and unassigned[bidder]:
                holder, units = offered.popitem()
                units_won = min(units, unassigned[bidder])
                sold[bidder] += units_won
                unassigned[bidder] -= units_won
                if units > units_won:
                    offered[holder] = units - units_won
                if holder is not None:
                    if not unassigned[holder]:
                        bidders.append(holder)
                    unassigned[holder] += units_won
            if not offered:
                offered_by_cell[target], sold_by_cell[target] = sold, Counter()
                prices.set(target, prices.of[target] + epsilon)
    return {
        (holder, target): taxis
        for target in demand
        for holder, taxis in (
            Counter(offered_by_cell[target]) + sold_by_cell[target]
        ).items()
    }


def plan_moves(balances: dict[Cell, int], slack: float) -> Plan:
    """Return moves that bring all balances to 0 within (1 + `slack`) times the optimal cost."""
    supply = {cell: taxis for cell, taxis in sorted(balances.items()) if taxis > 0}
    demand = {cell: -taxis for cell, taxis in sorted(balances.items()) if taxis < 0}
    if sum(balances.values()) or slack <= 0:
        raise ValueError(
            "the balances must add up to 0, and the slack must be positive"
        )
    size = max(map(max, balances), default=0) + 1
    prices = _PriceIndex(list(demand), size)
    epsilon = size / 16
    while True:
        plan = _run_auction(supply, demand, prices, epsilon)
        cost = sum(taxis * cells_apart(*move) for move, taxis in plan.items())
        lower_bound = -sum(units * prices.of[cell] for cell, units in demand.items())
        for cell, taxis in supply.items():
            target = prices.cheapest_from(cell)
            lower_bound += taxis * (cells_apart(cell, target) + prices.of[target])
        if cost <= (1 + slack) * lower_bound:
            return plan
        epsilon /= 2
